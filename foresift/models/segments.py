"""Complete-linkage hierarchical clustering of a single integer column.

In one dimension, clusters are intervals and only adjacent ones can merge. Spark bins the rows
into a bounded number of narrow intervals, which are then merged on the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS_PER_INTERVAL = 1_024

Interval = tuple[int, int]


def _case_by_interval(
    value: Column, intervals: list[Interval], results: list[int]
) -> Column:
    cases = (
        F.when(value <= high, result) for (_, high), result in zip(intervals, results)
    )
    return F.coalesce(*cases, F.lit(None))


def _subdivide(values_df: DataFrame, intervals: list[Interval]) -> list[Interval]:
    """Split each interval into equal-width bins and return each non-empty bin's min and max."""
    value = F.col("value")
    bin_widths = [(high - low) // CELLS_PER_INTERVAL + 1 for low, high in intervals]
    interval_start = _case_by_interval(value, intervals, [low for low, _ in intervals])
    bin_start = value - (value - interval_start) % _case_by_interval(
        value, intervals, bin_widths
    )
    bounds_df = values_df.groupBy(bin_start).agg(F.min(value), F.max(value))
    return sorted((low, high) for _, low, high in bounds_df.collect())


def _merge_adjacent_intervals(intervals: list[Interval], k: int) -> list[Interval]:
    merged = list(intervals)
    while len(merged) > k:
        idx = min(range(len(merged) - 1), key=lambda i: merged[i + 1][1] - merged[i][0])
        merged[idx : idx + 2] = [(merged[idx][0], merged[idx + 1][1])]
    return merged


def with_linkage_segments(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Add a ``segment`` column, numbered 1 to ``k`` in ascending order of value.

    With fewer than ``k`` distinct values, each value gets its own segment.
    """
    values_df = df.select(F.col(value_col).cast("long").alias("value")).dropna()
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    intervals = [] if min_value is None else [(min_value, max_value)]
    # Extreme outliers can push all other values into a few bins, so subdivide again as needed.
    while len(intervals) < k and any(low < high for low, high in intervals):
        intervals = _subdivide(values_df, intervals)
    segments = _merge_adjacent_intervals(intervals, k)
    segment = _case_by_interval(F.col(value_col), segments, list(range(1, k + 1)))
    return df.withColumn("segment", segment.cast("int"))
