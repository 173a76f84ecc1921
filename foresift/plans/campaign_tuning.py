"""Campaign model evaluation and tuning: learning curves, out-of-fold scores, cutoffs, grid search."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.boosting.settings import BoostSettings
from foresift.boosting.training import EarlyStopping, TrainingResult, train
from foresift.boosting.tuning import Axes, grid_search
from foresift.functions.numbers import log_scale, threshold_label
from foresift.operators.columns import unpivot_metrics
from foresift.operators.metrics import label_by_target_rate
from foresift.plans import campaign_matrices as matrices
from foresift.plans.campaign_features import KEY, MAIN_FEATURES
from foresift.plans.campaign_models import LOG_LOSS_MODEL, fit_main_model, is_test
from foresift.session import materialize
from foresift.sources.inputs import Source
from foresift.sources.outputs import require_empty_output, write_outputs

SHALLOW_MODEL = BoostSettings(rounds=100, rate=0.01, max_depth=3)
SEARCHED_MODEL = BoostSettings(rounds=1_000, min_gain=1)
# Candidate values for each hyperparameter in the grid search.
SEARCH_GRID = {
    "rate": [0.01, 0.001, 0.0001],
    "max_depth": [2, 4, 6, 8, 10],
    "feature_share": [0.5, 0.7, 0.9],
    "row_share": [0.5, 0.7, 0.9],
    "min_child_weight": [1, 2, 6],
}
# Fractions of the ensemble compared in staged predictions: 125, 232 and all 500 trees.
STAGE_FRACTIONS = (Fraction(125, 500), Fraction(232, 500), 1)
EXPECTED_FAILURE_RATE = 0.65968


def _cross_validate_shallow(
    spark: SparkSession, source: Source, rounds: int | None
) -> TrainingResult:
    matrix = matrices.build_main_matrix(spark, source)
    settings = SHALLOW_MODEL.limited_to(rounds)
    return train(
        matrix, settings, n_folds=5, stopping=EarlyStopping("auc", patience=10)
    )


def _score_test_with_main_model(
    spark: SparkSession, source: Source, rounds: int | None
) -> DataFrame:
    matrix = matrices.build_main_matrix(spark, source)
    probability = fit_main_model(matrix, rounds).probability()
    return matrix.rows.filter(is_test()).withColumn("probability", probability)


def cross_validation_curve(
    spark: SparkSession, source: Source, rounds: int | None = None
) -> DataFrame:
    """Return training and validation AUC per round over five folds, to show overfitting."""
    result = _cross_validate_shallow(spark, source, rounds)
    is_best = F.col("round_no") == result.verdict.best_round
    return result.fold_curve().withColumn("is_best", is_best)


def out_of_fold_scores(
    spark: SparkSession, source: Source, rounds: int | None = None
) -> DataFrame:
    """Score every labelled campaign with a model that was fitted on the other four folds."""
    scores = _cross_validate_shallow(spark, source, rounds).out_of_fold_scores()
    return scores.select(
        KEY, F.col("label").alias("final_status"), "fold", "probability"
    )


def holdout_curves(
    spark: SparkSession, source: Source, rounds: int | None = None
) -> DataFrame:
    """Return the log-loss model's fit and holdout deviance, error and AUC curves in long format."""
    matrix = matrices.with_split_roles(
        matrices.build_graded_sentiment_matrix(spark, source, matrices.BASIC_FEATURES)
    )
    settings = LOG_LOSS_MODEL.limited_to(rounds)
    metrics = ["deviance", "error_rate", "auc"]
    result = train(matrix, settings, holdout=matrices.is_holdout(), metrics=metrics)
    return unpivot_metrics(result.curve(), ["round_no", "series"], metrics)


def staged_predictions(
    spark: SparkSession, source: Source, rounds: int | None = None
) -> DataFrame:
    """Score every campaign with a quarter, about half and all of the log-loss model's trees."""
    matrix = matrices.with_split_roles(
        matrices.build_graded_sentiment_matrix(spark, source, matrices.BASIC_FEATURES)
    )
    model = train(
        matrix, LOG_LOSS_MODEL.limited_to(rounds), holdout=matrices.is_holdout()
    ).model
    tree_counts = [math.ceil(model.n_trees * fraction) for fraction in STAGE_FRACTIONS]
    margins = F.posexplode(model.staged_margins(tree_counts)).alias("place", "margin")
    return matrix.rows.select(KEY, "role", margins).select(
        KEY,
        (F.col("place") + 1).alias("stage"),
        "role",
        F.lit(tree_counts)[F.col("place")].alias("n_trees"),
        model.probability(F.col("margin")).alias("probability"),
    )


def campaign_score_diagnostics(
    spark: SparkSession,
    source: Source,
    rounds: int | None = None,
    cutoff: float = 0.4,
    dollar_cap: float = 100_000,
) -> DataFrame:
    """Return the main model's test predictions with goal and duration, to inspect their effect."""
    dollar_goal, duration_days = (
        F.col("numbers")[MAIN_FEATURES.index(name)]
        for name in ("dollar_goal", "duration_days")
    )
    return _score_test_with_main_model(spark, source, rounds).select(
        KEY,
        "probability",
        threshold_label(F.col("probability"), cutoff).alias("above"),
        dollar_goal.alias("dollar_goal"),
        duration_days.alias("duration_days"),
        log_scale(dollar_goal, "log10").alias("log10_dollars"),
        log_scale(duration_days, "log10").alias("log10_duration"),
        (dollar_goal < dollar_cap).eqNullSafe(True).alias("under_cap"),
    )


def campaign_rate_matched_labels(
    spark: SparkSession,
    source: Source,
    rounds: int | None = None,
    failure_share: float = EXPECTED_FAILURE_RATE,
) -> DataFrame:
    """Label test campaigns with the main model, at the cutoff that matches ``failure_share``."""
    scores = materialize(
        _score_test_with_main_model(spark, source, rounds).select(KEY, "probability")
    )
    return label_by_target_rate(scores, "probability", failure_share)


def campaign_feature_importance(
    spark: SparkSession, source: Source, rounds: int | None = None
) -> DataFrame:
    """Rank the main model's features by relative gain, cover and split count."""
    return fit_main_model(
        matrices.build_main_matrix(spark, source), rounds
    ).importance()


def campaign_grid_search_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
    grid: Axes = SEARCH_GRID,
    n_folds: int = 5,
) -> DataFrame:
    """Grid search hyperparameters by cross-validated AUC, then refit and save the best model."""
    require_empty_output(spark, output)
    settings = SEARCHED_MODEL.limited_to(rounds)
    search = grid_search(
        matrices.build_main_matrix(spark, source), settings, grid, n_folds
    )
    write_outputs(
        spark, output, {"fold_scores": search.fold_scores, **search.model.tables()}
    )
    n_trees = F.lit(settings.rounds).alias("rounds")
    return search.summary.select(*grid, n_trees, "mean_auc", "std_auc", "is_best")
