"""Exact, distributed complete-linkage clustering of an integer column of any cardinality.

In one dimension, clusters are intervals and only adjacent clusters merge. A pair's *height* is the
width of its union, with ties broken in favour of the left pair. A merge can only increase the
heights of adjacent pairs, so a pair that is a local minimum will merge regardless of other merges
(reciprocal nearest neighbours; Murtagh, 1983). Tasks perform these merges independently, and
sorting all merges by height recovers the order of the sequential algorithm.
"""

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.operators.columns import named
from foresift.operators.ranking import with_row_number
from foresift.session import materialize_as_parquet, ship_package

CLUSTERS_PER_BLOCK = 4_096
# Number of clusters needed on each side to decide whether a cluster in a run merges with the next.
RUN_MARGIN = 2


class Cluster(NamedTuple):
    """An interval whose left child ends at ``left_high`` and right child starts at ``right_low``."""

    low: int
    high: int
    n_rows: int
    left_high: int | None = None
    right_low: int | None = None


_EXTENT_FIELDS = Cluster._fields[:3]
# A merge pass returns the clusters it created, plus all clusters still open for further merges.
_MERGE_PASS_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys(Cluster._fields, pa.int64()), "is_open": pa.bool_()}
)
_MERGE_PASS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in Cluster._fields), "is_open boolean"]
)


def merge_safe_pairs(
    clusters: list[Cluster], is_first: bool, is_last: bool
) -> tuple[list[Cluster], list[Cluster]]:
    """Merge adjacent reciprocal nearest neighbours; return the open and the absorbed clusters.

    Clusters outside the block are unknown, so the pair at either edge can only merge if that edge
    is the start (``is_first``) or end (``is_last``) of the whole dataset.
    """
    stack, absorbed, pending = [], [], clusters[::-1]
    while pending:
        right = pending.pop()
        if stack:
            left = stack[-1]
            height = right.high - left.low
            below_previous = (
                height < left.high - stack[-2].low if len(stack) > 1 else is_first
            )
            below_next = height <= pending[-1].high - right.low if pending else is_last
            if below_previous and below_next:
                absorbed += [stack.pop(), right]
                n_rows = left.n_rows + right.n_rows
                pending.append(
                    Cluster(left.low, right.high, n_rows, left.high, right.low)
                )
                # Recheck the preceding pair, since the merge increased its neighbour's height.
                if stack:
                    pending.append(stack.pop())
                continue
        stack.append(right)
    return stack, absorbed


def _block_id(position: Column, size: int) -> Column:
    return F.floor((position - 1) / size)


def _merge_in_blocks(placed: DataFrame, n_clusters: int, size: int) -> DataFrame:
    """Merge within each block. Irregularly spaced values leave a few clusters at each edge."""

    def merge_block(block: pa.Table) -> pa.Table:
        columns = block.sort_by("place").to_pydict()
        clusters = list(map(Cluster, *(columns[name] for name in _EXTENT_FIELDS)))
        boundary_flags = columns["place"][0] == 1, columns["place"][-1] == n_clusters
        open_clusters, absorbed = merge_safe_pairs(clusters, *boundary_flags)
        rows = [(*cluster, True) for cluster in open_clusters]
        rows += [
            (*cluster, False) for cluster in absorbed if cluster.left_high is not None
        ]
        return pa.table(list(zip(*rows)), schema=_MERGE_PASS_ARROW_SCHEMA)

    blocks = placed.withColumn("block", _block_id(F.col("place"), size)).groupBy(
        "block"
    )
    return blocks.applyInArrow(merge_block, _MERGE_PASS_SCHEMA)


def _merge_along_runs(placed: DataFrame, size: int) -> DataFrame:
    """Merge each local-minimum pair, and every second pair after it while that remains safe.

    With evenly spaced values each pair depends on the previous one, so blocks cannot progress
    independently. Here a pair is *chained* if it becomes a local minimum once the pair two
    positions back has merged. It inherits that pair's merge decision, which is forward-filled
    across runs of any length using a summary table with two rows per block.
    """
    position, low, high = map(F.col, ("place", "low", "high"))
    nearby_blocks = F.array(
        *(_block_id(position + offset, size) for offset in (-RUN_MARGIN, 0, RUN_MARGIN))
    )
    block_window = Window.partitionBy("block").orderBy("place")

    def value_at(name: str, offset: int) -> Column:
        return F.lead(name, offset).over(block_window)

    height = value_at("high", 1) - low
    below_next = F.coalesce(
        height <= value_at("high", 2) - value_at("low", 1), height.isNotNull()
    )
    is_local_min = below_next & F.coalesce(
        height < high - value_at("low", -1), F.lit(True)
    )
    is_chained = below_next & F.coalesce(
        height < high - value_at("low", -2), F.lit(False)
    )
    decisions_df = materialize_as_parquet(
        placed.withColumn("block", F.explode(F.array_distinct(nearby_blocks)))
        .withColumns(
            {
                "parity": position % 2,
                "fate": F.when(is_local_min | ~is_chained, is_local_min),
            }
        )
        .filter(F.col("block") == _block_id(position, size))
    )

    group_keys = ["block", "parity"]
    parity_window = Window.partitionBy("parity").orderBy("block")
    preceding_blocks = parity_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        decisions_df.groupBy(*group_keys)
        .agg(
            F.max_by("fate", F.when(F.col("fate").isNotNull(), position)).alias("fate")
        )
        .select(
            *group_keys,
            F.last("fate", ignorenulls=True).over(preceding_blocks).alias("carried"),
        )
    )
    last_decision = F.last("fate", ignorenulls=True).over(
        Window.partitionBy(*group_keys).orderBy("place")
    )
    merges_with_next = F.coalesce(last_decision, "carried").cast("int")
    is_pair = F.count("*") == 2
    return (
        decisions_df.join(carry_df, group_keys)
        .withColumn("union", position + merges_with_next)
        .groupBy("union")
        .agg(
            F.min(low).alias("low"),
            F.max(high).alias("high"),
            F.sum("n_rows").alias("n_rows"),
            F.when(is_pair, F.min(high)).alias("left_high"),
            F.when(is_pair, F.max(low)).alias("right_low"),
        )
        .select(*Cluster._fields, F.lit(True).alias("is_open"))
    )


def _compute_all_merges(leaves_df: DataFrame, size: int) -> DataFrame:
    """Merge until one cluster remains, falling back to run merging when block merging stalls."""
    clusters_df = leaves_df
    n_open = leaves_df.count()
    is_stalled = False
    pass_dfs = [
        leaves_df.sparkSession.createDataFrame(_MERGE_PASS_ARROW_SCHEMA.empty_table())
    ]
    while n_open > 1:
        ranked_df = with_row_number(clusters_df, ["low"], name="place")
        pass_df = (
            _merge_along_runs(ranked_df, size)
            if is_stalled
            else _merge_in_blocks(ranked_df, n_open, size)
        )
        pass_dfs.append(materialize_as_parquet(pass_df))
        clusters_df = pass_dfs[-1].filter("is_open").select(*_EXTENT_FIELDS)
        n_before, n_open = n_open, clusters_df.count()
        is_stalled = not is_stalled and n_open > max(n_before // 2, size)
    return (
        reduce(DataFrame.unionByName, pass_dfs)
        .dropna(subset="left_high")
        .drop("is_open")
    )


def build_linkage_tree(
    df: DataFrame, value: str, block_clusters: int = CLUSTERS_PER_BLOCK
) -> DataFrame:
    """Return the complete-linkage dendrogram of a column's distinct values, one row per merge.

    ``merge_no`` starts at 1 and is ordered by ``height``, then ``low``. The merged cluster spans
    ``low`` to ``high`` and has ``n_rows`` rows. Its left child ends at ``left_high`` and was created
    by ``left_merge``; its right child starts at ``right_low`` and was created by ``right_merge``.
    The merge number is null for a leaf child. Nulls are ignored, and fewer than two distinct values
    give an empty result.

    Each task holds ``block_clusters`` clusters at a time, which does not affect the result. A pass
    leaves a few clusters per block for irregularly spaced values, and half the clusters for evenly
    spaced ones. Only gaps that shrink or grow monotonically across many blocks may need one pass
    per block.
    """
    if block_clusters < RUN_MARGIN:
        raise ValueError(f"A block must hold at least {RUN_MARGIN} clusters.")
    ship_package(df.sparkSession)
    counts_df = (
        df.select(named(value).cast("bigint").alias("low"))
        .dropna()
        .groupBy("low")
        .count()
    )
    leaves_df = materialize_as_parquet(
        counts_df.selectExpr("low", "low as high", "count as n_rows")
    )
    merges_df = _compute_all_merges(leaves_df, block_clusters).withColumn(
        "height", F.expr("high - low")
    )
    numbered_df = materialize_as_parquet(
        with_row_number(merges_df, ["height", "low"], name="merge_no")
    )
    left_children_df = numbered_df.selectExpr(
        "low", "high as left_high", "merge_no as left_merge"
    )
    right_children_df = numbered_df.selectExpr(
        "low as right_low", "high", "merge_no as right_merge"
    )
    return (
        numbered_df.join(left_children_df, ["low", "left_high"], "left")
        .join(right_children_df, ["right_low", "high"], "left")
        .select("merge_no", "left_merge", "right_merge", "height", *Cluster._fields)
    )
