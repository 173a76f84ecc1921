"""Descriptive statistics for column profiles, histograms and box plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.functions.times import (
    elapsed_time,
    epoch_to_timestamp,
    epoch_to_utc,
    year_month,
)
from foresift.operators.bounded import broadcast_if_small
from foresift.operators.columns import named
from foresift.operators.ranking import rank_distinct_values
from foresift.session import materialize

WHISKER_IQR_MULTIPLIER = 1.5
SKETCH_MERGE_GROUPS = 512


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile each column per group: position, data type, and row, column and null counts."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            (F.count("*") - F.count(named(name))).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    profiles = df.groupBy(*by).agg(F.array(*column_stats).alias("_columns"))
    return profiles.select(*by, F.inline("_columns"))


def column_totals(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per group, with ``mean_<column>`` and ``sum_<column>`` of finite values."""
    aggregates = (
        agg_func(finite(F.col(name))).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in (("mean", F.avg), ("sum", F.sum))
    )
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), *aggregates)


def time_range_aggregates(epochs: Mapping[str, Column]) -> list[Column]:
    """Return ``first_<name>`` and ``last_<name>`` timestamp aggregates for each epoch column."""
    return [
        agg_func(epoch_to_timestamp(seconds)).alias(f"{prefix}_{name}")
        for name, seconds in epochs.items()
        for prefix, agg_func in (("first", F.min), ("last", F.max))
    ]


def gap_stats_by_label(
    df: DataFrame, start_col: str, end_col: str, label: str
) -> DataFrame:
    """Return the row count, fraction of equal times and mean absolute time gap per label.

    Rows missing either time are excluded.
    """
    gap = F.abs(elapsed_time(F.col(start_col), F.col(end_col), "seconds"))
    return (
        df.filter(gap.isNotNull())
        .groupBy(label)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg((gap == 0).cast("int")).alias("same_time_share"),
            F.avg(gap).alias("mean_gap_seconds"),
        )
    )


def monthly_label_counts(df: DataFrame, epoch_col: str, label: str) -> DataFrame:
    """Count rows per ``month`` (yyyyMM) and label, excluding null timestamps."""
    months = df.select(year_month(epoch_to_utc(F.col(epoch_col))).alias("month"), label)
    counts = months.groupBy("month", label).agg(F.count("*").alias("n_rows"))
    return counts.filter(F.col("month").isNotNull())


def histogram_by_label(
    df: DataFrame, value: Column, label: str, low: float, width: float, n_bins: int
) -> DataFrame:
    """Count rows per label and bin (``bin_low``, ``bin_high``], including empty bins.

    The first bin also includes its lower edge. Out-of-range values are ignored.
    """
    bin_index = (
        F.greatest(F.ceil((value - low) / width) - 1, F.lit(0)).cast("int").alias("bin")
    )
    counts = (
        df.filter(value.between(low, low + n_bins * width))
        .groupBy(label, bin_index)
        .count()
    )
    all_bins = (
        counts.groupBy(label)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    )
    return all_bins.select(
        label,
        (low + F.col("bin") * width).alias("bin_low"),
        (low + (F.col("bin") + 1) * width).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n_rows"),
    )


def is_outlier(value: Column) -> Column:
    """Check if a value is outside the Tukey fences based on ``lower_hinge`` and ``upper_hinge``."""
    lower = F.col("lower_hinge")
    upper = F.col("upper_hinge")
    margin = WHISKER_IQR_MULTIPLIER * (upper - lower)
    return ~value.between(lower - margin, upper + margin)


def box_stats(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Compute each group's exact median, Tukey hinges, whiskers and number of outliers.

    Results have no rounding error for integer values.
    """
    ranked = materialize(
        rank_distinct_values(df.filter(F.col(by).isNotNull()), value_col, [by])
    )
    group_sizes = ranked.groupBy(by).agg(F.max("last_rank").alias("n"))
    n_groups = group_sizes.count()
    n = F.col("n")
    value = F.col(value_col)

    def value_at_rank(rank: Column) -> Column:
        """Return the value at a rank, averaging the two adjacent values for a half-integer rank."""
        in_range = (F.col("first_rank") <= F.ceil(rank)) & (
            F.col("last_rank") >= F.floor(rank)
        )
        return F.avg(F.when(in_range, value))

    hinge_rank = (F.ceil(n / 2) + 1) / 2
    hinges = (
        ranked.join(broadcast_if_small(group_sizes, n_groups), by)
        .groupBy(by, "n")
        .agg(
            value_at_rank(hinge_rank).alias("lower_hinge"),
            value_at_rank((n + 1) / 2).alias("median"),
            value_at_rank(n + 1 - hinge_rank).alias("upper_hinge"),
        )
    )
    inlier_value = F.when(~is_outlier(value), value)
    return (
        ranked.join(broadcast_if_small(hinges, n_groups), by)
        .groupBy(*hinges.columns)
        .agg(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            F.sum(F.when(is_outlier(value), F.col("n_rows")).otherwise(0)).alias(
                "n_outliers"
            ),
        )
    )


def box_outliers(df: DataFrame, value_col: str, by: str, stats: DataFrame) -> DataFrame:
    """Return the rows outside their group's whiskers, given the output of ``box_stats``."""
    hinges = broadcast_if_small(
        stats.select(by, "lower_hinge", "upper_hinge"), stats.count()
    )
    return df.join(hinges, by).filter(is_outlier(F.col(value_col))).select(*df.columns)


def approx_quartiles(
    df: DataFrame, value_col: str, by: str, rank_error: float
) -> DataFrame:
    """Estimate each group's quartiles in one pass, with relative rank error ``rank_error``."""
    # Merging sketches can double their error, so build them with four times the accuracy.
    estimates = F.percentile_approx(value_col, [0.25, 0.5, 0.75], round(4 / rank_error))
    quartiles = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(by)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(by, "n", F.posexplode("estimates").alias("place", value_col))
    )
    return quartiles.select(by, (F.col("place") + 1).alias("quartile"), "n", value_col)


def approx_frequent_items(
    df: DataFrame, item_col: str, share: float, error: float
) -> DataFrame:
    """Find the items that make up at least ``share`` of the rows, in bounded memory.

    Each ``estimate`` is within ``error`` * ``total`` of the true count, and no item below
    ``share`` - ``error`` is reported. Fixed-size sketches are shuffled instead of per-item counts.
    """
    share_threshold = share - error / 2
    # A frequent-items sketch that tracks m items has an error below 3.5 / m of the total.
    n_reported = round(1 / (share - error)) + 1
    n_tracked = round(7 / error) + 1
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(item_col), F.lit(n_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(n_tracked)
    )
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(n_reported)
    )
    # Merge in two stages so that no single task receives a sketch from every partition. The second
    # stage groups by a constant because Spark cannot combine an empty set of sketches.
    summary = (
        df.filter(F.col(item_col).isNotNull())
        .withColumn("_team", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("_team")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy(F.lit("all"))
        .agg(F.sum("n").alias("total"), top_items.alias("top"))
    )
    estimates = summary.select(F.inline("top").alias(item_col, "estimate"), "total")
    return estimates.filter(F.col("estimate") >= share_threshold * F.col("total"))
