"""Row numbers, running totals and order statistics that avoid sorting a group in a single task.

A window partitioned by group processes each group in one task. This module instead splits the
sort order into range buckets of similar size. Windows run within each bucket, and a small offsets
table supplies the totals of preceding buckets. Bucket assignment depends only on the data, so it
is deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.session import get_shuffle_partitions

RANGE_COLUMN = "_range"
MIN_RANGE_ROWS = 2_048
RANGES_PER_PARTITION = 32


def with_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``RANGE_COLUMN``, the index of similarly sized range buckets sorted by ``order``.

    Bucket boundaries are sort keys sampled by hash: one in ``MIN_RANGE_ROWS``, and at most
    ``RANGES_PER_PARTITION`` per shuffle partition.
    """
    max_bounds = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1
    sort_key = F.struct(*order)
    key_hash = F.xxhash64("key")
    bounds = (
        df.select(sort_key.alias("key"))
        .filter(F.pmod(key_hash, F.lit(MIN_RANGE_ROWS)) == 0)
        .orderBy(key_hash, "key")
        .limit(max_bounds)
        .agg(F.sort_array(F.collect_list("key")))
    )
    bucketed_df = df.withColumns(
        {"_key": sort_key, "_bounds": bounds.scalar(), RANGE_COLUMN: F.lit(0)}
    )
    # Unroll the binary search so it stays in generated code. Each step is wrapped in a generator,
    # or the optimizer would collapse the projections into an expression of exponential size.
    for power in reversed(range(max_bounds.bit_length())):
        probe = f"{RANGE_COLUMN} + {1 << power}"
        next_index = F.expr(
            f"if(get(_bounds, {probe} - 1) < _key, {probe}, {RANGE_COLUMN})"
        )
        bucketed_df = bucketed_df.withColumn(
            RANGE_COLUMN, F.explode(F.array(next_index))
        )
    return bucketed_df.drop("_key", "_bounds")


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum of each named weight, including the current row.

    ``order`` must be unique within a group, and weights must not be null. ``df`` is scanned
    three times, so materialize it first if it is expensive to compute.
    """
    bucketed_df = with_range_buckets(df, [*by, *order]).withColumn(
        "_group", F.struct(F.lit(0), *by)
    )
    partition_cols = ["_group", RANGE_COLUMN]
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one group can span each bucket boundary, so there is at most one offset row per bucket.
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in weights
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(weight).over(running_window)
        + F.coalesce(f"_carried_{name}", F.lit(0))
        for name, weight in weights.items()
    }
    return (
        bucketed_df.join(F.broadcast(offsets_df), partition_cols, "left")
        .withColumns(sums)
        .drop(*offsets_df.columns)
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return running_totals(df, order, {name: F.lit(1)}, by)


def rank_distinct_values(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct non-null values with their ranks in ascending order.

    ``n_rows`` is the value's row count; those rows span ranks ``first_rank`` to ``last_rank``.
    """
    value_counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("n_rows"))
    )
    ranked_df = running_totals(
        value_counts, [value], {"last_rank": F.col("n_rows")}, by
    )
    return ranked_df.withColumn("first_rank", F.col("last_rank") - F.col("n_rows") + 1)


def kth_largest(df: DataFrame, value: str, k: int) -> float | None:
    """Return the k-th largest value, counting duplicates, or None if there are fewer than k."""
    ranked_df = rank_distinct_values(
        df.select((-F.col(value)).alias("negated")), "negated"
    )
    kth_df = ranked_df.filter(F.lit(k).between(F.col("first_rank"), F.col("last_rank")))
    return kth_df.agg(0 - F.min("negated")).first()[0]


def exact_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float]
) -> list[float]:
    """Return exact quantiles using linear interpolation. Requires at least one non-null value."""
    n_values = df.filter(F.col(value).isNotNull()).count()
    positions = [p * (n_values - 1) for p in probabilities]

    def value_at(index: int) -> Column:
        return F.min(F.when(F.col("last_rank") > index, F.col(value)))

    neighbours = (
        F.array(value_at(math.floor(pos)), value_at(math.ceil(pos)))
        for pos in positions
    )
    pairs = rank_distinct_values(df, value).agg(*neighbours).first()
    return [float(np.quantile(pair, pos % 1)) for pair, pos in zip(pairs, positions)]


def top_k(df: DataFrame, value: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the ``k`` rows with the highest value, using ``ties`` as tiebreaker columns."""
    return sort_by_count(df, value, ties).limit(k)


def sort_by_count(df: DataFrame, count_col: str, ties: Sequence[str]) -> DataFrame:
    """Sort by count in descending order, using ``ties`` as tiebreaker columns."""
    return df.orderBy(F.desc(count_col), *ties)


def last_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Keep the last ``n`` rows of each group and add ``recency``, where 1 is the last row.

    Spark also applies the limit before the shuffle, so no task receives an entire large group.
    """
    desc_window = Window.partitionBy(*by).orderBy(*map(F.desc, order))
    return df.withColumn("recency", F.row_number().over(desc_window)).filter(
        F.col("recency") <= n
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], reverse: bool = False
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``, or the first if ``reverse`` is set.

    Nulls sort lowest. The remaining columns break ties, so the result does not depend on input
    order. Map-side partial aggregation handles skewed keys.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    agg_fn = F.min if reverse else F.max
    latest_df = df.groupBy(*key).agg(
        agg_fn(F.struct(*order, *other_cols)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*df.columns)
