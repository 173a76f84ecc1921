"""Feature matrices for the campaign models, each materialized once in the shared directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.models.matrix import FeatureMatrix, assemble_features
from foresift.operators.sampling import ordered_split
from foresift.plans.campaign_features import (
    TIME_GAPS,
    KEY,
    LENGTHS,
    MAIN_FEATURES,
    MONTH_FEATURES,
    WORD_COUNTS,
    campaign_features,
    is_labelled,
    with_derived_features,
)
from foresift.plans.campaign_reports import FIT_FRACTION
from foresift.plans.campaign_text import with_graded_sentiment, with_keyword_counts
from foresift.session import materialize, ensure_min_partitions
from foresift.sources.inputs import Source, load_table

BASIC_FEATURES = ["sentiment", "prep_days", "duration_days", "goal_per_day"]
BROAD_FEATURES = [
    "sentiment",
    *TIME_GAPS,
    "dollar_goal",
    "dollars_per_day",
    *LENGTHS,
    *WORD_COUNTS,
]
CALENDAR_FEATURES = [*BROAD_FEATURES, *MONTH_FEATURES]
SIZE_FEATURES = [*LENGTHS, *WORD_COUNTS, "log_goal", "log_prep", "log_duration"]


def _load_campaign_features(spark: SparkSession, source: Source) -> DataFrame:
    return with_derived_features(
        ensure_min_partitions(load_table(spark, source, "campaigns"))
    )


def _assemble_and_materialize(
    df: DataFrame, dense_cols: Sequence[str], terms: DataFrame | None = None
) -> FeatureMatrix:
    label = F.when(is_labelled(), F.col("final_status"))
    matrix = assemble_features(df, KEY, label, dense_cols, keep=["split"], terms=terms)
    return matrix.with_rows(materialize(matrix.rows))


def build_main_matrix(
    spark: SparkSession, source: Source, only: Column | None = None
) -> FeatureMatrix:
    """Assemble the 22 features from ``campaign_features``, optionally filtering rows by ``only``."""
    features = campaign_features(spark, source)
    return _assemble_and_materialize(
        features if only is None else features.filter(only), MAIN_FEATURES
    )


def build_graded_sentiment_matrix(
    spark: SparkSession, source: Source, features: Sequence[str]
) -> FeatureMatrix:
    """Assemble the given features, scoring sentiment with the graded lexicon."""
    return _assemble_and_materialize(
        with_graded_sentiment(_load_campaign_features(spark, source), source), features
    )


def build_keyword_matrix(spark: SparkSession, source: Source) -> FeatureMatrix:
    """Assemble text size and log-scaled features, followed by counts of frequent keyword terms."""
    columns = (KEY, "split", "final_status", "keywords", *SIZE_FEATURES)
    features, terms = with_keyword_counts(
        _load_campaign_features(spark, source).select(*columns), source
    )
    return _assemble_and_materialize(features, SIZE_FEATURES, terms)


def split_role_by_key(labelled: DataFrame) -> Column:
    """Return an expression that splits campaigns into "fit" and then "holdout", in key order.

    It depends only on the key column, so it gives the same split in any table of these campaigns.
    """
    keys = ordered_split(labelled.select(KEY), KEY, FIT_FRACTION)
    max_fit_key = keys.filter(F.col("role") == "fit").agg(F.max(KEY)).first()[0]
    return F.when(F.col(KEY) <= max_fit_key, "fit").otherwise("holdout")


def with_split_roles(matrix: FeatureMatrix) -> FeatureMatrix:
    """Add ``role``, from ``split_role_by_key`` for labelled rows and "unlabelled" otherwise."""
    has_label = F.col("label").isNotNull()
    role = F.when(
        has_label, split_role_by_key(matrix.rows.filter(has_label))
    ).otherwise("unlabelled")
    return matrix.with_rows(matrix.rows.withColumn("role", role))


def is_holdout() -> Column:
    """Check if ``with_split_roles`` assigned a row to the holdout set."""
    return F.col("role") == "holdout"
