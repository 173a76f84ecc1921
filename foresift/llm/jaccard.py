"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Matches are found by T-occurrence search in an inverted index (``divide_skip.py``). No machine holds
the index for the whole corpus. It is sharded so that any two similar sets share a shard:

1. Documents with identical shingle sets form an *equivalence class*, which is searched once.
2. A set with too many singleton shingles (found in no other set) cannot reach the required overlap
   and is pruned.
3. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri et al., 2006). A set
   is routed to the *host* of each such shingle, which is the first set in its posting list.
   Near-duplicates usually have the same host for all their shingles, so they are shuffled once or
   twice rather than once per shingle.
4. The sets routed to a host form a *bucket*. A bucket that is too large for one shard is split into
   tiles. Each tile is first compared with a few pivots, which connects near-duplicates. The
   *outliers* (``stray``), the sets outside the bucket's largest connected component, are then
   compared with every tile.

No matches are lost to caps or sampling. Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.llm.divide_skip import find_similar_sets
from foresift.llm.lone_shingles import count_singleton_shingles
from foresift.llm.shingles import ShingleSets
from foresift.llm.texts import (
    Texts,
    add_text_metrics,
    sizes_to_offsets,
    temp_column_name,
)
from foresift.operators.columns import named
from foresift.operators.components import connected_components
from foresift.operators.joins import join_skewed
from foresift.session import materialize_as_parquet, get_shuffle_partitions

SHINGLES_PER_TILE = 1 << 17
# Fixed weight added to each set's shingle count, which limits the number of small sets per tile.
SET_OVERHEAD = 64
# A set is pruned if about one in this many of its shingles is a singleton.
SINGLETON_RARITY = 2.5
BITMAP_FILTER_WORDS = 1 << 21
SET_KEY_COLUMNS = ["signature", "checksum"]
EDGE_FIELDS = "a bigint, b bigint, n_shared bigint, n_union bigint"


def _prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Use a bitmap to drop, before the shuffle, most rows whose ``row`` hash is not in ``keys_df``."""
    word = F.pmod(F.shiftright("row", 6), F.lit(BITMAP_FILTER_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, int(row & 63))")
    bitmap = F.broadcast(keys_df.groupBy(word).agg(F.bit_or(bit).alias("bits")))
    joined = df.select("*", word).join(bitmap, "word")
    return joined.filter(F.col("bits").bitwiseAND(bit) != 0).select(df.columns)


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_tiles)


def _assign_to_shards(candidates: DataFrame, shard: Column) -> DataFrame:
    assignments = candidates.select(
        shard.alias("shard"), "set_id", "component", "stray", "typical"
    )
    return assignments.dropDuplicates(["shard", "set_id"])


class JaccardJoin:
    """Matches documents whose shingle sets satisfy 100 * intersection >= ``percent`` * union.

    A-Z are lowercased, and words are split on ASCII whitespace. A text with too few words has one
    shingle. A null text or one without words has no shingles and matches nothing. Duplicate input
    rows are preserved. A null key is only used as a class or component ID if no other key is
    available. Other columns are ignored, and empty input produces empty results. A very long text
    is held in memory in full, at about twenty times its size. ``tile_shingles`` controls the shard
    size and never affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        shingle_words: int = 5,
        percent: int = 80,
        tile_shingles: int = SHINGLES_PER_TILE,
    ) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and the percentage is 1 to 100."
            )
        self._key = key
        self._shingle_words = shingle_words
        self._percent = percent
        self._tile_shingles = tile_shingles
        df = docs.select(named(key).alias("member"), named(text).alias("text"))
        df = df.withColumn("row", F.xxhash64("member", "text"))
        self._members = materialize_as_parquet(self._identified(df))
        self._classes = materialize_as_parquet(
            self._members.filter(F.col("n_shingles") > 0)
            .groupBy(*SET_KEY_COLUMNS, "n_shingles")
            .agg(
                F.min("member").alias("class_id"),
                F.min("row").alias("row"),
                F.count("*").alias("n_rows"),
            )
        )
        self._sets = materialize_as_parquet(self._fetched(df, self._hopeful(df)))
        self._guests = materialize_as_parquet(
            self._with_crowds(materialize_as_parquet(self._routes()))
        )

    def groups(self) -> DataFrame:
        """Return every row's key, ``n_shingles``, ``class_id`` and ``component_id``.

        ``class_id`` is the smallest key with the same shingle set, and ``component_id`` is the
        smallest key in the same connected component.
        """
        edges = self._search(self._tiles(self._guests))
        components = self._components(edges)
        oversized = self._guests.filter(F.col("n_tiles") > 1)
        if not oversized.isEmpty():
            extra_edges = self._search(
                self._tile_pairs(self._with_strays(oversized, components))
            )
            components = self._components(edges.union(extra_edges))

        labelled = self._sets.select("set_id", *SET_KEY_COLUMNS, "class_id").join(
            components, "set_id"
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("class_id").alias("component_id"), F.count("*").alias("n_sets")
        )
        resolved = join_skewed(labelled, component_ids, ["component"], "n_sets")
        classes = self._classes.select(*SET_KEY_COLUMNS, "class_id", "n_rows").join(
            resolved.select(*SET_KEY_COLUMNS, "component_id"), SET_KEY_COLUMNS, "left"
        )
        id_lookup = classes.filter((F.col("n_rows") > 1) | F.isnotnull("component_id"))
        return join_skewed(
            self._members, id_lookup, SET_KEY_COLUMNS, "n_rows", "left"
        ).select(
            F.col("member").alias(self._key),
            "n_shingles",
            F.coalesce("class_id", "member").alias("class_id"),
            F.coalesce("component_id", "class_id", "member").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return each matching class pair once, with ``n_shared`` and ``n_union`` shingle counts.

        Unlike ``groups``, this is quadratic in the size of a near-duplicate cluster.
        """
        is_oversized = F.col("n_tiles") > 1
        outliers = self._guests.filter(is_oversized).withColumn("stray", F.lit(True))
        assignments = self._tiles(self._guests.filter(~is_oversized)).union(
            self._tile_pairs(outliers)
        )
        edges = self._search(assignments, every_link=True).distinct()
        for side in "ab":
            edges = edges.join(
                self._sets["set_id", "class_id"].toDF(side, f"id_{side}"), side
            )
        sorted_ids = F.sort_array(F.array("id_a", "id_b"))
        class_columns = sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b")
        return edges.select(*class_columns, "n_shared", "n_union")

    def _identified(self, df: DataFrame, with_shingles: bool = False) -> DataFrame:
        """Replace each text with its set size, ``SET_KEY_COLUMNS`` and optionally its shingles."""
        shingle_words = self._shingle_words
        fields = "n_shingles bigint, signature bigint, checksum bigint"

        def compute_set_columns(texts: Texts) -> list:
            sets = ShingleSets.of(texts, shingle_words)
            return [sets.sizes, sets.signatures(), sets.checksums(), sets.to_arrow()]

        schema = f"{fields}, shingles array<bigint>" if with_shingles else fields
        return add_text_metrics(df, "text", schema, compute_set_columns).drop("text")

    def _hopeful(self, df: DataFrame) -> DataFrame:
        """Return candidate classes, pruning those with too many singleton shingles to match."""
        slack_percent = 100 - self._percent
        total_shingles = self._classes.agg(F.sum("n_shingles")).first()[0] or 0
        fraction = min(SINGLETON_RARITY * max(slack_percent, 1) / 100, 1)
        singleton_counts = count_singleton_shingles(
            df, self._shingle_words, fraction, total_shingles
        )
        # If two sets have the same signature, the singleton count is unreliable for both.
        has_collision = F.count("*").over(Window.partitionBy("signature")) > 1
        can_match = 100 * F.coalesce("n_lone", F.lit(0)) <= slack_percent * F.col(
            "n_shingles"
        )
        joined = self._classes.join(singleton_counts.hint("merge"), "signature", "left")
        candidates = joined.withColumn("stays", can_match | has_collision).filter(
            "stays"
        )
        return materialize_as_parquet(
            candidates.select("row", *SET_KEY_COLUMNS, "class_id")
        )

    def _fetched(self, df: DataFrame, classes: DataFrame) -> DataFrame:
        """Re-read one text per class, compute its ``shingles`` and assign a ``set_id``."""
        lookup = classes.select(
            "row", F.struct(*SET_KEY_COLUMNS).alias("wanted"), "class_id"
        )
        texts = _prefilter_by_bitmap(df, classes).join(lookup.hint("merge"), "row")
        # Row hashes can collide, so the expected set key is used to disambiguate them.
        deduped = texts.withColumn("crc", F.crc32("text")).dropDuplicates(
            ["row", "wanted", "crc"]
        )
        return (
            self._identified(deduped, with_shingles=True)
            .filter(F.col("wanted") == F.struct(*SET_KEY_COLUMNS))
            .select(*SET_KEY_COLUMNS, "class_id", "n_shingles", "shingles")
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    def _routes(self) -> DataFrame:
        """Return the hosts each set is routed to, with a shingle frequency score (``typical``).

        Shingles are ordered by posting list length, then by host. The overlap of two sets cannot
        exceed either set's suffix starting at their first common shingle, so that suffix must be
        at least as long as the overlap required by the smallest possible matching set.
        """
        percent, size = self._percent, F.col("n_shingles")
        postings = self._sets.select(
            "set_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("length"),
            F.min("set_id").alias("host"),
            F.min(size).alias("least"),
        )
        runs = (
            join_skewed(
                postings.hint("merge"),
                shingle_stats.filter("length > 1"),
                ["shingle"],
                "length",
            )
            .groupBy("set_id", "n_shingles", "length", "host")
            .agg(F.count("*").alias("n"), F.min("least").alias("least"))
        )
        set_window = Window.partitionBy("set_id")
        suffix_size = F.sum("n").over(
            set_window.orderBy(F.desc("length"), F.desc("host"))
        )
        min_match_size = F.greatest(
            "least", F.expr(f"({percent} * n_shingles + 99) div 100")
        )
        routes = runs.select(
            "host",
            "set_id",
            (size + SET_OVERHEAD).alias("weight"),
            F.sum(F.col("n") / size * F.col("length"))
            .over(set_window)
            .alias("typical"),
            ((100 + percent) * suffix_size >= percent * (size + min_match_size)).alias(
                "is_rare"
            ),
        )
        return (
            routes.filter("is_rare").drop("is_rare").dropDuplicates(["host", "set_id"])
        )

    def _n_tiles(self, condition: Column) -> Column:
        """Return an aggregate for the number of tiles needed by the sets matching ``condition``."""
        weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(F.ceil(weight / self._tile_shingles), F.count_if(condition))

    def _with_crowds(self, routes: DataFrame) -> DataFrame:
        """Drop buckets with a single set, add each bucket's ``n_tiles`` and flag its pivots."""
        pivots = F.array(
            F.max_by("set_id", "typical"), F.min("set_id"), F.max("set_id")
        )
        buckets = routes.groupBy("host").agg(
            F.count("*").alias("n_sets"),
            self._n_tiles(F.lit(True)).alias("n_tiles"),
            pivots.alias("pivots"),
        )
        candidates = join_skewed(
            routes, buckets.filter(F.col("n_sets") > 1), ["host"], "n_sets"
        )
        is_pivot = F.array_contains("pivots", F.col("set_id"))
        new_columns = {
            "is_pivot": is_pivot,
            "component": F.col("set_id"),
            "stray": F.lit(False),
        }
        return candidates.withColumns(new_columns).drop("pivots", "n_sets")

    def _with_strays(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        labelled = candidates.drop("component").join(components, "set_id")
        largest_components = (
            labelled.groupBy("host", "component")
            .count()
            .groupBy("host")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.sum("count").alias("n_sets"),
            )
        )
        joined = join_skewed(labelled, largest_components, ["host"], "n_sets")
        return joined.withColumn("stray", F.col("component") != F.col("largest")).drop(
            "n_sets"
        )

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Assign each set to one tile of its bucket, and pivots to all. Small tiles share a shard."""
        n_shards = (
            1 + (candidates.agg(F.sum("weight")).first()[0] or 0) // self._tile_shingles
        )
        n_tiles = F.col("n_tiles")
        pivot_tiles = F.when(F.col("is_pivot"), F.sequence(F.lit(0), n_tiles - 1))
        tiled = candidates.withColumn(
            "tile", F.explode(pivot_tiles.otherwise(F.array(_tile_id(n_tiles))))
        )
        return _assign_to_shards(
            tiled, F.pmod(F.pmod(F.xxhash64("host"), n_shards) + tiled.tile, n_shards)
        )

    def _tile_pairs(self, candidates: DataFrame) -> DataFrame:
        """Pair each outlier tile with every tile in its bucket, using one shard per pair.

        Outlier tiles are numbered first.
        """
        is_outlier = F.col("stray")
        tile_counts = candidates.groupBy("host").agg(
            F.count("*").alias("n_sets"),
            self._n_tiles(is_outlier).alias("n_first"),
            self._n_tiles(~is_outlier).alias("n_last"),
        )
        n_outlier_tiles = F.col("n_first")
        n_core_tiles = F.col("n_last")
        tile = F.when(is_outlier, _tile_id(n_outlier_tiles)).otherwise(
            n_outlier_tiles + _tile_id(n_core_tiles)
        )
        n_pairs = F.when(is_outlier, n_outlier_tiles + n_core_tiles).otherwise(
            n_outlier_tiles
        )
        paired = join_skewed(
            candidates, tile_counts.filter(n_outlier_tiles > 0), ["host"], "n_sets"
        ).withColumn("partner", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
        return _assign_to_shards(
            paired, F.xxhash64("host", F.sort_array(F.array(tile, "partner")))
        )

    def _search(self, assignments: DataFrame, every_link: bool = False) -> DataFrame:
        """Index each shard and probe it with its own sets, starting with the best connected."""
        percent = self._percent

        def search_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("stray", "ascending"), ("typical", "descending")])
            sets = shard["shingles"].combine_chunks()
            sizes = sets.value_lengths().to_numpy().astype(np.int64)
            components = None if every_link else shard["component"].to_numpy()
            matches = find_similar_sets(
                sets.flatten().to_numpy(), sizes_to_offsets(sizes), percent, components
            )
            endpoints, [n_shared] = np.split(
                np.array(list(matches), np.int64).reshape(-1, 3).T, [2]
            )
            a, b = np.sort(shard["set_id"].to_numpy()[endpoints], axis=0)
            n_union = sizes[endpoints].sum(axis=0) - n_shared
            return pa.table({"a": a, "b": b, "n_shared": n_shared, "n_union": n_union})

        return materialize_as_parquet(
            assignments.join(
                self._sets.select("set_id", "shingles").hint("merge"), "set_id"
            )
            .repartition(get_shuffle_partitions(assignments.sparkSession), "shard")
            .groupBy("shard")
            .applyInArrow(search_shard, EDGE_FIELDS)
        )

    def _components(self, edges: DataFrame) -> DataFrame:
        """Return the connected ``component`` of every candidate ``set_id``."""
        components = connected_components(edges, "a", "b").withColumnRenamed(
            "node", "set_id"
        )
        labelled = self._sets.select("set_id").join(components, "set_id", "left")
        return materialize_as_parquet(
            labelled.withColumn("component", F.coalesce("component", "set_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Deduplicate documents, keeping one per ``JaccardJoin`` component with all its columns.

    The document with the smallest key is kept (nulls last), with ties broken by a hash of the text.
    Rows with the same key and text count as one document, and an arbitrary one of them is kept.
    Texts without words match nothing and are all kept. Empty input produces an empty result.
    """
    id_col = temp_column_name()
    is_null_key = named(key).isNull()
    text_hash = F.xxhash64(named(text))
    sort_key = F.struct(
        is_null_key.alias("unnamed"),
        named(key).alias("key"),
        text_hash.alias("content"),
    )
    keyed = docs.withColumn(id_col, sort_key)
    groups = JaccardJoin(keyed, id_col, text, shingle_words, percent).groups()
    canonical_ids = groups.select(F.col("component_id").alias(id_col)).distinct()
    # Identical join key types let the deduplication and the join share one shuffle of the texts.
    aligned = keyed.withColumn(
        id_col, sort_key.cast(canonical_ids.schema[id_col].dataType)
    )
    return (
        aligned.dropDuplicates([id_col])
        .join(canonical_ids, id_col, "left_semi")
        .drop(id_col)
    )
