"""Exact and near-duplicate image detection.

Fingerprints are deduplicated first, so an image with a million copies is searched only once.
Individual images are joined back only when the result needs a row for each.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.functions.bits import differing_bits, hamming_distance
from foresift.operators.images import Grid
from foresift.operators.joins import join_skewed
from foresift.operators.near_search import NearDuplicateSearch
from foresift.operators.pairs import pair_linked_groups, pairs_within
from foresift.session import materialize


@dataclass(frozen=True)
class CopyGroups:
    """Images grouped by identical fingerprint. Each ``group`` ID is its smallest image key.

    ``members`` has one row per image (``member``), with its ``group`` and the group's ``size``.
    ``prints`` has one row per group, with its ``size`` and ``fingerprint``.
    """

    members: DataFrame
    prints: DataFrame

    @classmethod
    def of(cls, hashes_df: DataFrame, key: str) -> "CopyGroups":
        """Group images by ``digest`` and ``fingerprint``, keeping other columns in ``members``."""
        hashes_df = materialize(hashes_df.withColumnRenamed(key, "member"))
        groups_df = materialize(
            hashes_df.groupBy("digest", "fingerprint").agg(
                F.min("member").alias("group"), F.count("*").alias("size")
            )
        )
        members_df = join_skewed(
            hashes_df.drop("fingerprint"),
            groups_df.drop("fingerprint"),
            ["digest"],
            "size",
        )
        return cls(members_df.drop("digest"), groups_df.drop("digest"))

    def exact_duplicates(self) -> DataFrame:
        """Return every image except the one with the smallest key in each group."""
        return self.members.filter(F.col("member") != F.col("group"))

    def matches(self, search: NearDuplicateSearch = NearDuplicateSearch()) -> DataFrame:
        """Return near-duplicate group pairs, plus a self-pair for each multi-image group."""
        duplicates_df = self.prints.filter(F.col("size") > 1)
        links_df = materialize(search.links(self.prints))
        return links_df.union(
            duplicates_df.select("group", "size", "group", "size", F.lit(0))
        )

    def near_duplicates(
        self, search: NearDuplicateSearch = NearDuplicateSearch()
    ) -> DataFrame:
        """Return exact and near-duplicate pairs (``member_a`` < ``member_b``) with ``differing_bits``."""
        pair_cols = ("member_a", "member_b")
        return pair_linked_groups(self.members, self.matches(search)).select(
            F.least(*pair_cols).alias("member_a"),
            F.greatest(*pair_cols).alias("member_b"),
            "differing_bits",
        )

    def matches_between(
        self, owner_col: str, search: NearDuplicateSearch = NearDuplicateSearch()
    ) -> DataFrame:
        """Return the image match count (``n_matches``) and ``min_bits`` for pairs of owners.

        Copies are pre-aggregated per owner, which avoids enumerating individual image pairs.
        """
        counts_df = self.members.groupBy("group", owner_col).count()
        owners_df = materialize(
            counts_df.select("group", F.struct(owner_col, "count").alias("member"))
        )
        sizes_df = owners_df.groupBy("group").agg(F.count("*").alias("size"))
        fingerprints_df = materialize(self.prints.drop("size").join(sizes_df, "group"))
        members_df = join_skewed(
            owners_df, fingerprints_df.drop("fingerprint"), ["group"], "size"
        )
        a, b = F.col("member_a"), F.col("member_b")
        return (
            CopyGroups(members_df, fingerprints_df)
            .near_duplicates(search)
            .filter(a[owner_col] != b[owner_col])
            .groupBy(
                a[owner_col].alias(f"{owner_col}_a"),
                b[owner_col].alias(f"{owner_col}_b"),
            )
            .agg(
                F.sum(a["count"] * b["count"]).alias("n_matches"),
                F.min("differing_bits").alias("min_bits"),
            )
        )

    def clusters(
        self, search: NearDuplicateSearch = NearDuplicateSearch()
    ) -> DataFrame:
        """Return each ``member`` with its ``cluster`` (connected component) and ``cluster_size``."""
        components_df = search.components(self.prints)
        groups_df = self.prints.join(
            components_df.toDF("group", "cluster"), "group", "left"
        ).select("group", "size", F.coalesce("cluster", "group").alias("cluster"))
        sizes_df = groups_df.groupBy("cluster").agg(F.sum("size").alias("cluster_size"))
        group_clusters_df = join_skewed(
            groups_df, sizes_df, ["cluster"], "cluster_size"
        )
        clustered_df = join_skewed(
            self.members.drop("size"), group_clusters_df, ["group"], "size"
        )
        return clustered_df.select("member", "cluster", "cluster_size")


def pairwise_distances_by_group(
    hashes_df: DataFrame, group_col: str, key: str, grid: Grid = Grid()
) -> DataFrame:
    """Return ``differing_bits`` and ``distance`` for all image pairs within each non-null group."""
    members_df = hashes_df.filter(F.col(group_col).isNotNull()).select(
        F.col(group_col).alias("group"), F.struct(key, "fingerprint").alias("member")
    )
    a, b = F.col("member_a"), F.col("member_b")
    distance_args = ("member_a.fingerprint", "member_b.fingerprint", grid.n_words)
    return pairs_within(materialize(members_df)).select(
        F.col("group_a").alias(group_col),
        F.least(a[key], b[key]).alias("member_a"),
        F.greatest(a[key], b[key]).alias("member_b"),
        differing_bits(*distance_args).alias("differing_bits"),
        hamming_distance(*distance_args, grid.n_bits).alias("distance"),
    )
