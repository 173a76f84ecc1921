"""Evaluation and thresholding of the risk score supplied with each loan application."""

from pyspark.sql import DataFrame, SparkSession

from foresift.operators import metrics
from foresift.plans.credit_features import KEY, default_label
from foresift.sources.inputs import Source, load_table

SCORE_COLUMN = "risk_rate"


def _load_applications(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "credit_applications")


def _load_labelled_applications(spark: SparkSession, source: Source) -> DataFrame:
    return (
        _load_applications(spark, source)
        .filter("split = 'train'")
        .select("*", default_label())
    )


def risk_score_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the risk score as a probability of default by error rate, log loss and deviance."""
    score_counts = metrics.to_score_counts(
        _load_labelled_applications(spark, source), "label", SCORE_COLUMN
    )
    return metrics.binary_metrics(score_counts).drop("exponential_loss")


def risk_score_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of the risk score as a predictor of default."""
    return metrics.roc_auc(
        metrics.to_score_counts(
            _load_labelled_applications(spark, source), "label", SCORE_COLUMN
        )
    )


def approx_risk_auc(
    spark: SparkSession, source: Source, error: float = 0.005
) -> DataFrame:
    """Estimate the risk score's ROC AUC per applicant category in one pass, without sorting."""
    applications = _load_labelled_applications(spark, source).fillna({"score_1": ""})
    return metrics.approx_roc_auc(
        applications, "label", SCORE_COLUMN, ["score_1"], error
    )


def threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of applications flagged at each cutoff from 0.101 to 0.600."""
    return metrics.sweep_cutoffs(_load_applications(spark, source), SCORE_COLUMN)


def target_rate_cutoff(
    spark: SparkSession, source: Source, negative_share: float = 0.65968
) -> DataFrame:
    """Label applications using the exact cutoff that leaves ``negative_share`` unflagged."""
    scores = _load_applications(spark, source).select(KEY, SCORE_COLUMN)
    return metrics.label_by_target_rate(scores, SCORE_COLUMN, negative_share).drop(
        SCORE_COLUMN
    )
