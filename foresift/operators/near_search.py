"""Near-duplicate search using equi-joins on LSH keys; every near-duplicate pair shares a key.

* If at most t bits differ among p parts, then some part differs in at most r = t // p bits
  (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
* A family of 2^(r+1) - 1 masks has, for any r bits, a mask that excludes them all (Pagh,
  "Locality-sensitive hashing without false negatives", 2016).

With one word per part, the defaults give 210 keys of about 34 bits each, compared with 20 bits for
plain banding. At tens of millions of images even these keys yield too many false positives, and
two-word parts work better: 945 keys of about 61 bits.

The input has one row per distinct ``fingerprint``, with a ``group`` ID and a ``size``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.bits import differing_bits
from foresift.operators.components import connected_components
from foresift.operators.images import WORD_BITS, Grid
from foresift.operators.joins import join_skewed
from foresift.operators.pairs import pair_linked_groups, pairs_within, add_column_suffix
from foresift.session import materialize_as_parquet, materialize, ensure_min_partitions

# Each additional bit of radius doubles the number of keys.
MAX_RADIUS = 5


def build_covering_masks(radius: int, n_words: int) -> list[list[int]]:
    """Return masks of ``n_words`` words such that any ``radius`` bits are excluded by some mask."""
    n_masks = 2 ** (radius + 1) - 1

    def build_mask_word(code: int, word: int) -> int:
        bit_codes = ((word * WORD_BITS + bit) % n_masks + 1 for bit in range(WORD_BITS))
        return sum(
            (bit_code & code).bit_count() % 2 << bit
            for bit, bit_code in enumerate(bit_codes)
        )

    return [
        [build_mask_word(code, word) for word in range(n_words)]
        for code in range(1, n_masks + 1)
    ]


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Search for pairs whose normalized Hamming distance is strictly below ``max_distance``.

    Each key is derived from ``key_words`` words of the fingerprint. With ``complete=False``, the
    search uses a seventh of the one-word keys or a quarter of the two-word keys. It then misses at
    most a few percent of pairs right at the threshold, and almost no closer pairs.
    """

    max_distance: float = 0.05
    complete: bool = True
    grid: Grid = Grid()
    key_words: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self._radius() <= MAX_RADIUS:
            raise ValueError(
                f"The distance must be above 0 and at most {0.1 / self.key_words:g}."
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return near-duplicate pairs (``group_a`` < ``group_b``), sizes and ``differing_bits``."""
        return self._verify_within(
            pairs_within(self.buckets(fingerprints)), fingerprints
        )

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Return the connected components of ``links`` without enumerating every edge.

        Each fingerprint is first compared with one representative of each of its buckets. This
        connects large clusters of near-duplicates, so pairs within them can be skipped.
        """
        bucket_keys = self.buckets(fingerprints)
        aggs = (F.count("*").alias("size"), F.min("member").alias("member_b"))
        shared_buckets = (
            bucket_keys.groupBy("group").agg(*aggs).filter(F.col("size") > 1)
        )
        members = materialize(
            join_skewed(bucket_keys, shared_buckets, ["group"], "size")
        )
        star_pairs = members.filter(F.col("member") != F.col("member_b"))
        edge_cols = ("group_a", "group_b")
        star_edges = self._verify_within(
            star_pairs.withColumnRenamed("member", "member_a"), fingerprints
        )
        initial_components = connected_components(star_edges, *edge_cols)
        remaining_pairs = _pair_outside_largest_component(
            members.filter(F.col("size") > 2), initial_components
        )
        remaining_edges = self._verify_within(remaining_pairs, fingerprints).select(
            *edge_cols
        )
        return connected_components(
            remaining_edges.union(initial_components), *edge_cols
        )

    def buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Return each fingerprint's LSH bucket keys as ``group``, with its ID as ``member``."""
        n_words = self.key_words
        masks = build_covering_masks(self._radius(), n_words)
        active_masks = masks if self.complete else masks[: max(len(masks) // 4, 1)]
        masked_words = (
            F.expr(f"get(fingerprint, start + {i}) & mask[{i}]") for i in range(n_words)
        )
        return (
            ensure_min_partitions(fingerprints)
            .withColumn(
                "start", F.explode(F.lit(list(range(0, self.grid.n_words, n_words))))
            )
            .select("*", F.posexplode(F.lit(active_masks)).alias("mask_no", "mask"))
            .select(F.xxhash64("start", "mask_no", *masked_words), "group")
            .toDF("group", "member")
        )

    def verify(
        self, candidates: DataFrame, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Deduplicate candidate (``left``, ``right``) group pairs and keep the near-duplicates."""
        hamming_distance = differing_bits(
            "fingerprint_a", "fingerprint_b", self.grid.n_words
        )
        pairs = joined_df = materialize_as_parquet(
            candidates.toDF("group_a", "group_b").distinct()
        )
        # The join keys can be skewed: one image may pair with every member of a large cluster.
        for suffix, fingerprints in {"a": left, "b": right}.items():
            join_key = f"group_{suffix}"
            lookup_df = (
                pairs.groupBy(join_key)
                .count()
                .join(add_column_suffix(fingerprints, suffix), join_key)
            )
            joined_df = join_skewed(joined_df, lookup_df, [join_key], "count").drop(
                "count"
            )
        return joined_df.select(
            "group_a",
            "size_a",
            "group_b",
            "size_b",
            hamming_distance.alias("differing_bits"),
        ).filter(F.col("differing_bits") <= self.grid.bits_under(self.max_distance))

    def _verify_within(
        self, candidates: DataFrame, fingerprints: DataFrame
    ) -> DataFrame:
        pair_cols = ("member_a", "member_b")
        return self.verify(
            candidates.select(F.least(*pair_cols), F.greatest(*pair_cols)),
            fingerprints,
            fingerprints,
        )

    def _radius(self) -> int:
        n_parts = math.ceil(self.grid.n_words / self.key_words)
        return self.grid.bits_under(self.max_distance) // n_parts


def _pair_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Pair the members of each bucket, skipping pairs where both are in its largest component."""
    labelled_members = members.join(
        components.toDF("member", "component"), "member", "left"
    ).select("group", "member", F.coalesce("component", "member").alias("component"))
    bucket_stats = (
        labelled_members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.sum("count").alias("n_members"),
            F.max("count").alias("n_inside"),
        )
    )
    mixed_buckets = materialize(
        bucket_stats.filter(F.col("n_inside") < F.col("n_members"))
    )

    def subgroup_cols(in_largest: Column, suffix: str = "") -> list[Column]:
        size = F.when(in_largest, F.col("n_inside")).otherwise(
            F.col("n_members") - F.col("n_inside")
        )
        group = F.struct("group", in_largest.alias("inside"))
        return [group.alias(f"group{suffix}"), size.alias(f"size{suffix}")]

    joined_df = join_skewed(labelled_members, mixed_buckets, ["group"], "n_members")
    subgroup_members = joined_df.select(
        *subgroup_cols(F.col("component") == F.col("largest")), "member"
    )
    subgroups = mixed_buckets.withColumn("inside", F.explode(F.lit([False, True])))
    links = subgroups.select(
        *subgroup_cols(F.lit(False), "_a"), *subgroup_cols(F.col("inside"), "_b")
    )
    return pair_linked_groups(subgroup_members, links)
