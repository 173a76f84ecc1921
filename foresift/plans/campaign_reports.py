"""Exploratory analysis of the campaigns: summary statistics, samples and segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.times import SECONDS_PER_UNIT, epoch_to_utc, week_of_year
from foresift.models.cluster_tree import build_linkage_tree
from foresift.models.segments import with_linkage_segments
from foresift.operators import statistics
from foresift.operators.columns import (
    drop_missing,
    map_columns,
    project_columns,
    union_splits,
)
from foresift.operators.joins import with_region_name
from foresift.operators.sampling import ordered_split, sample_fraction, sample_rows
from foresift.plans.campaign_features import (
    KEY,
    time_gap,
    is_labelled,
    with_dollar_goal,
)
from foresift.session import materialize
from foresift.sources.inputs import Source, load_table
from foresift.sources.outputs import write_outputs

FIT_FRACTION = 0.6
BOX_STAT_COLUMNS = (
    "lower_whisker",
    "lower_hinge",
    "median",
    "upper_hinge",
    "upper_whisker",
)
SAMPLED_COLUMNS = (KEY, "launched_at", "final_status")


def _load_training_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "campaigns").filter(F.col("split") == "train")


def _load_labelled_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "campaigns").filter(is_labelled())


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the size, schema and nulls of the campaign and credit tables, per split."""
    profiles = {
        name: statistics.profile_columns(load_table(spark, source, name), ["split"])
        for name in ("campaigns", "credit_applications")
    }
    return union_splits(profiles, "table_name").select(
        "table_name", *profiles["campaigns"].columns
    )


def campaign_split_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the size, success rate and time range of each split."""
    n_labelled, n_funded = (
        F.count_if(F.col("final_status").isin(labels)) for labels in ([0, 1], [1])
    )
    aggregates = (
        F.count("*").alias("n_campaigns"),
        n_labelled.alias("n_labelled"),
        n_funded.alias("n_funded"),
        F.try_divide(n_funded, n_labelled).alias("success_rate"),
        *statistics.time_range_aggregates(
            {"created": F.col("created_at"), "deadline": F.col("deadline")}
        ),
    )
    campaigns = load_table(spark, source, "campaigns")
    return campaigns.groupBy("split").agg(*aggregates).drop("first_deadline")


def regional_goal_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate dollar goals by region and currency, excluding currencies with no exchange rate."""
    converted = with_dollar_goal(
        load_table(spark, source, "campaigns"), drop_unknown=True
    )
    return (
        with_region_name(converted, load_table(spark, source, "country_regions"))
        .fillna({"region_name": "unknown"})
        .groupBy("region_name", "currency")
        .agg(
            F.count("*").alias("n_campaigns"),
            F.sum("dollar_goal").alias("total_dollars"),
            F.avg("dollar_goal").alias("mean_dollars"),
        )
    )


def deadline_gap_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the time between the deadline and the state change, per outcome."""
    campaigns = _load_labelled_campaigns(spark, source)
    gap_stats = statistics.gap_stats_by_label(
        campaigns, "deadline", "state_changed_at", "final_status"
    )
    return gap_stats.withColumnRenamed("n_rows", "n_campaigns")


def monthly_outcome_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count funded and failed campaigns by the month of their deadline."""
    counts = statistics.monthly_label_counts(
        _load_labelled_campaigns(spark, source), "deadline", "final_status"
    )
    return project_columns(
        counts, rename={"month": "deadline_month", "n_rows": "n_campaigns"}
    )


def creation_week_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count campaigns per outcome by the week of year they were created, in five-week bins."""
    campaigns = _load_labelled_campaigns(spark, source)
    week = week_of_year(epoch_to_utc(F.col("created_at")))
    bins = statistics.histogram_by_label(
        campaigns, week, "final_status", low=0, width=5, n_bins=11
    )
    return bins.withColumnRenamed("n_rows", "n_campaigns")


def _duration_box_stats(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return box-plot statistics in days, and the outliers. Whole seconds keep the fences exact."""
    durations = _load_labelled_campaigns(spark, source).select(
        KEY,
        "final_status",
        time_gap("duration_days").alias("duration_days"),
        time_gap("duration_days", "seconds").cast("long").alias("seconds"),
    )
    stats = materialize(statistics.box_stats(durations, "seconds", "final_status"))
    outliers = statistics.box_outliers(durations, "seconds", "final_status", stats)
    column_mapping = {name: name for name in BOX_STAT_COLUMNS}
    stats_in_days = map_columns(
        stats, column_mapping, lambda seconds: seconds / SECONDS_PER_UNIT["days"]
    )
    return stats_in_days.select(
        "final_status", "n", *BOX_STAT_COLUMNS, "n_outliers"
    ), outliers.drop("seconds")


def duration_box_stats(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute exact box-plot statistics of duration per outcome, and write the outliers."""
    stats, outliers = _duration_box_stats(spark, source)
    write_outputs(spark, output, {"outliers": outliers})
    return stats


def duration_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the campaigns whose duration is outside the box-plot whiskers for their outcome."""
    _, outliers = _duration_box_stats(spark, source)
    return outliers


def approx_duration_quartiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of duration per outcome in one pass, without sorting."""
    durations = _load_labelled_campaigns(spark, source).withColumn(
        "duration_days", time_gap("duration_days")
    )
    return statistics.approx_quartiles(
        durations, "duration_days", "final_status", rank_error
    )


def campaign_sample_fraction(
    spark: SparkSession, source: Source, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of an exact fraction of the training campaigns."""
    return sample_fraction(
        _load_training_campaigns(spark, source).select(*SAMPLED_COLUMNS),
        KEY,
        fraction,
        seed,
    )


def campaign_sample_rows(
    spark: SparkSession, source: Source, size: int = 10_000, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of an exact number of training campaigns."""
    return sample_rows(
        _load_training_campaigns(spark, source).select(*SAMPLED_COLUMNS),
        KEY,
        size,
        seed,
    )


def campaign_ordered_split(
    spark: SparkSession, source: Source, fit_share: float = FIT_FRACTION
) -> DataFrame:
    """Number the labelled campaigns in key order, and split them into fit and holdout sets."""
    return ordered_split(
        _load_labelled_campaigns(spark, source).select(KEY, "final_status"),
        KEY,
        fit_share,
    )


def lifespan_segments(
    spark: SparkSession, source: Source, n_segments: int = 10
) -> DataFrame:
    """Cluster all training campaigns by the time from creation to deadline."""
    lifespans = _load_training_campaigns(spark, source).select(
        KEY,
        time_gap("lifespan_days").alias("lifespan_days"),
        time_gap("lifespan_days", "seconds").alias("seconds"),
    )
    valid_lifespans = drop_missing(lifespans, "seconds")
    return with_linkage_segments(valid_lifespans, "seconds", n_segments).drop("seconds")


def lifespan_cluster_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Return every merge in the training campaigns' lifespan dendrogram, to help choose a cut.

    Campaigns with equal lifespans share a leaf, and the two clusters with the smallest combined
    range merge first (complete linkage). Whole seconds keep the comparisons exact; the result is
    in days.
    """
    lifespans = _load_training_campaigns(spark, source).select(
        time_gap("lifespan_days", "seconds").alias("seconds")
    )
    day_columns = (
        (F.col(name) / SECONDS_PER_UNIT["days"]).alias(f"{name}_days")
        for name in ("low", "high", "height")
    )
    return build_linkage_tree(lifespans, "seconds").select(
        "merge_no",
        "left_merge",
        "right_merge",
        *day_columns,
        F.col("n_rows").alias("n_campaigns"),
    )
