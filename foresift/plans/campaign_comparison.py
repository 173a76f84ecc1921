"""Compare campaign models and classification cutoffs on a shared holdout set."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresift.boosting.ensemble import BoostedModel
from foresift.boosting.settings import BoostSettings
from foresift.boosting.training import train
from foresift.models.matrix import FeatureMatrix
from foresift.operators.bounded import local_table
from foresift.operators.columns import union_splits
from foresift.operators.metrics import (
    SCORE_COUNTS_SCHEMA,
    to_score_counts,
    confusion_counts,
    roc_auc,
)
from foresift.plans import campaign_matrices as matrices
from foresift.plans import campaign_models as models
from foresift.plans.campaign_features import is_labelled
from foresift.session import run_in_parallel, materialize
from foresift.sources.inputs import Source, load_table

# Candidate cutoffs, each previously tried with at least one of the models.
CUTOFFS = (0.3, models.TUNED_CUTOFF, 0.38, 0.395, models.LENIENT_CUTOFF, 0.45, 0.5)


def _score_holdout_by_model(
    spark: SparkSession, source: Source, rounds: int | None
) -> dict[str, DataFrame]:
    """Train each model on the "fit" split and return the holdout ``label`` and ``probability``."""
    labelled = load_table(spark, source, "campaigns").filter(is_labelled())
    role = matrices.split_role_by_key(labelled)

    def select_training_rows(matrix: FeatureMatrix) -> FeatureMatrix:
        return matrix.with_rows(matrix.rows.filter(role == "fit"))

    def score_holdout(matrix: FeatureMatrix, model: BoostedModel) -> DataFrame:
        return model.score(matrix.rows.filter(role == "holdout").dropna(subset="label"))

    def run_naive_bayes() -> DataFrame:
        model = models.fit_text_size_model(labelled.filter(role == "fit"))
        holdout = labelled.filter(role == "holdout").withColumn(
            "label", F.col("final_status")
        )
        return models.score_by_text_size(holdout, model)

    def run_sentiment_model(
        features: Sequence[str], settings: BoostSettings, n_trees: int
    ) -> DataFrame:
        matrix = matrices.build_graded_sentiment_matrix(spark, source, features)
        model = train(select_training_rows(matrix), settings.limited_to(rounds)).model
        return score_holdout(matrix, model.first_trees(n_trees))

    def run_main_model() -> DataFrame:
        matrix = matrices.build_main_matrix(spark, source)
        return score_holdout(
            matrix, models.fit_main_model(select_training_rows(matrix), rounds)
        )

    log_loss_args = (
        matrices.BASIC_FEATURES,
        models.LOG_LOSS_MODEL,
        models.LOG_LOSS_TREES,
    )
    exponential_args = (
        matrices.BROAD_FEATURES,
        models.EXPONENTIAL_MODEL,
        models.EXPONENTIAL_TREES,
    )
    tasks = {
        "naive_bayes": run_naive_bayes,
        "log_loss": partial(run_sentiment_model, *log_loss_args),
        "exponential": partial(run_sentiment_model, *exponential_args),
        "main": run_main_model,
    }
    return run_in_parallel(spark, tasks)


def campaign_model_comparison_job(
    spark: SparkSession,
    source: Source,
    rounds: int | None = None,
    cutoffs: Sequence[float] = CUTOFFS,
) -> DataFrame:
    """Evaluate four models at each cutoff on the same holdout set, and flag the most accurate."""
    scores = _score_holdout_by_model(spark, source, rounds)
    score_counts = {
        name: to_score_counts(df, "label", "probability") for name, df in scores.items()
    }
    # Add a zero-count row so that every model appears in the report even if the holdout is empty.
    zero_counts = local_table(spark, [(0.0, 0, 0)], SCORE_COUNTS_SCHEMA)
    padded = {name: df.union(zero_counts) for name, df in score_counts.items()}
    combined = materialize(union_splits(padded, "model"))
    confusion = confusion_counts(combined, cutoffs, ["model"])
    aucs = roc_auc(combined, ["model"]).select("model", "auc")
    report = confusion.withColumnRenamed("actual_positives", "funded").join(
        aucs, "model"
    )
    # An unpartitioned window is safe here: there is only one row per model and cutoff.
    window = Window.partitionBy().orderBy(
        F.desc("accuracy"), F.desc("auc"), "model", "cutoff"
    )
    return report.withColumn("is_best", F.row_number().over(window) == 1)
