"""Models that predict whether a campaign gets funded.

Every job writes ``predictions.csv``, with the ``project_id`` and ``final_status`` of the test
campaigns, along with its reports. Boosted models train for the number of rounds in their
settings, unless early stopping triggers or ``rounds`` sets a different limit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.boosting.ensemble import BoostedModel
from foresift.boosting.settings import BoostSettings
from foresift.boosting.training import EarlyStopping, train
from foresift.functions.numbers import threshold_label
from foresift.models.matrix import FeatureMatrix
from foresift.models.naive_bayes import NaiveBayesModel
from foresift.operators.metrics import sweep_cutoffs
from foresift.operators.ranking import top_k
from foresift.operators.statistics import column_totals, profile_columns
from foresift.plans import campaign_matrices as matrices
from foresift.plans.campaign_features import (
    KEY,
    LENGTHS,
    PIECES,
    is_labelled,
    text_size_features,
)
from foresift.session import materialize
from foresift.sources.inputs import Source, load_table
from foresift.sources.outputs import (
    rebalance_for_write,
    require_empty_output,
    write_outputs,
)

# Tuned hyperparameters for each model.
LOG_LOSS_MODEL = BoostSettings(rounds=500, rate=0.3, max_depth=3, max_splits=5)
EXPONENTIAL_MODEL = BoostSettings(
    "exponential", rounds=583, rate=0.03, max_depth=3, max_splits=5
)
MAIN_MODEL = BoostSettings(
    rounds=100,
    rate=0.025,
    min_child_weight=5,
    l2=0.01,
    row_share=0.8,
    feature_share=0.8,
)
REFITTED_MODEL = BoostSettings(
    rounds=5_000, rate=0.025, min_child_weight=5, row_share=0.8, feature_share=0.8
)
# These two stop early on the error rate at a 0.5 cutoff, which only changes in the first rounds
# if the base score is also 0.5.
DEEP_MODEL = BoostSettings(
    rounds=500,
    rate=0.01,
    max_depth=15,
    row_share=0.6,
    feature_share=0.6,
    base_score=0.5,
)
KEYWORD_MODEL = BoostSettings(
    rounds=1_000,
    rate=0.025,
    min_child_weight=5,
    row_share=0.7,
    feature_share=0.7,
    base_score=0.5,
)
# Number of trees the log-loss and exponential models use for prediction.
LOG_LOSS_TREES, EXPONENTIAL_TREES = 232, 581
# Probability cutoff at which the main model's predictions match the expected success rate.
TUNED_CUTOFF = 0.3432834
LENIENT_CUTOFF = 0.4


def is_test() -> Column:
    """Return a predicate that matches campaigns in the test split."""
    return F.col("split") == "test"


def _with_text_sizes(campaigns: DataFrame) -> DataFrame:
    """Add text size features, treating missing text as the string "nan" to avoid null sizes."""
    return campaigns.withColumns(text_size_features(if_blank="nan"))


def fit_text_size_model(campaigns: DataFrame) -> NaiveBayesModel:
    """Fit naive Bayes on the text lengths and token counts of the labelled campaigns."""
    labelled = _with_text_sizes(campaigns.filter(is_labelled()))
    return NaiveBayesModel.fit(labelled, "final_status", [*LENGTHS, *PIECES])


def score_by_text_size(campaigns: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add the predicted ``probability`` of success to each campaign."""
    return _with_text_sizes(campaigns).withColumn("probability", model.probability())


def predict_by_text_size(campaigns: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Predict ``probability`` and ``final_status`` for the test campaigns of a table or stream."""
    scored = score_by_text_size(campaigns.filter(is_test()), model)
    return scored.withColumn("final_status", threshold_label(F.col("probability"), 0.5))


def fit_main_model(matrix: FeatureMatrix, rounds: int | None) -> BoostedModel:
    """Train the main model with early stopping on the training error rate."""
    early_stopping = EarlyStopping("error_rate", patience=25)
    return train(matrix, MAIN_MODEL.limited_to(rounds), stopping=early_stopping).model


def _predict(matrix: FeatureMatrix, model: BoostedModel, cutoff: float) -> DataFrame:
    scored = model.score(matrix.rows)
    return materialize(
        scored.withColumn("predicted", threshold_label(scored.probability, cutoff))
    )


def _write_predictions_and_reports(
    output: str | None, scored: DataFrame, **reports: DataFrame
) -> None:
    predictions = scored.filter(is_test()).select(
        KEY, F.col("predicted").alias("final_status")
    )
    tables = {"predictions.csv": rebalance_for_write(predictions), **reports}
    write_outputs(scored.sparkSession, output, tables)


def _predicted_success_rate(scored: DataFrame) -> DataFrame:
    return column_totals(scored.filter(is_test()), ["predicted"])


def campaign_naive_bayes_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict success with the baseline model: naive Bayes on text size features only."""
    campaigns = load_table(spark, source, "campaigns")
    scored = predict_by_text_size(campaigns, fit_text_size_model(campaigns))
    shapes = profile_columns(campaigns, ["split"]).select(
        "split", "row_count", "column_count"
    )
    _write_predictions_and_reports(
        output,
        scored.withColumn("predicted", scored.final_status),
        inputs=shapes.distinct(),
    )
    return scored.select(KEY, "probability", "final_status")


def campaign_log_loss_boost_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Predict success from sentiment, timing and daily goal using shallow trees and a holdout."""
    require_empty_output(spark, output)
    matrix = matrices.with_split_roles(
        matrices.build_graded_sentiment_matrix(spark, source, matrices.BASIC_FEATURES)
    )
    settings = LOG_LOSS_MODEL.limited_to(rounds)
    result = train(
        matrix, settings, holdout=matrices.is_holdout(), metrics=["deviance"]
    )
    scored = _predict(matrix, result.model.first_trees(LOG_LOSS_TREES), cutoff=0.5)
    importance = result.model.first_trees(125).importance()
    _write_predictions_and_reports(
        output, scored, curve=result.curve(), importance=importance
    )
    n_trees = F.lit(result.model.n_trees).alias("rounds")
    return scored.select(KEY, "role", "probability", "predicted", n_trees)


def campaign_exponential_boost_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Predict success with the AdaBoost loss, evaluated by holdout and 3-fold cross-validation."""
    require_empty_output(spark, output)
    matrix = matrices.with_split_roles(
        matrices.build_graded_sentiment_matrix(spark, source, matrices.BROAD_FEATURES)
    )
    settings = EXPONENTIAL_MODEL.limited_to(rounds)
    holdout = matrices.is_holdout()
    result = train(
        matrix, settings, n_folds=3, holdout=holdout, metrics=["exponential_loss"]
    )
    scored = _predict(
        matrix, result.model.first_trees(EXPONENTIAL_TREES), LENIENT_CUTOFF
    )
    _write_predictions_and_reports(
        output,
        scored,
        curve=result.curve(),
        fold_curve=result.fold_curve(),
        importance=result.model.importance(),
        success_rate=_predicted_success_rate(scored),
    )
    n_trees = F.lit(result.model.n_trees).alias("rounds")
    return scored.select(KEY, "role", "margin", "probability", "predicted", n_trees)


def campaign_deep_boost_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Predict success with deep trees, adding each timestamp's calendar month as a feature."""
    require_empty_output(spark, output)
    matrix = matrices.build_graded_sentiment_matrix(
        spark, source, matrices.CALENDAR_FEATURES
    )
    early_stopping = EarlyStopping("error_rate", patience=15)
    model = train(matrix, DEEP_MODEL.limited_to(rounds), stopping=early_stopping).model
    scored = _predict(matrix, model, LENIENT_CUTOFF)
    _write_predictions_and_reports(output, scored, importance=model.importance())
    n_trees = F.lit(model.n_trees).alias("rounds")
    return scored.select(KEY, "split", "probability", "predicted", n_trees)


def campaign_success_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
    cutoff: float = TUNED_CUTOFF,
) -> DataFrame:
    """Predict success with the main model on 22 features, and save the model for later use."""
    require_empty_output(spark, output)
    matrix = matrices.build_main_matrix(spark, source)
    model = fit_main_model(matrix, rounds)
    scored = _predict(matrix, model, cutoff)
    _write_predictions_and_reports(
        output,
        scored,
        importance=model.importance(),
        success_rate=_predicted_success_rate(scored),
        cutoff_sweep=sweep_cutoffs(scored.filter(is_test()), "probability"),
        **model.tables(),
    )
    n_trees = F.lit(model.n_trees).alias("rounds")
    return scored.select(KEY, "split", "probability", "predicted", n_trees)


def campaign_scoring_job(
    spark: SparkSession,
    source: Source,
    trained: str,
    output: str | None = None,
    cutoff: float = TUNED_CUTOFF,
) -> DataFrame:
    """Score test campaigns with the model that ``campaign_success_job`` saved to ``trained``."""
    model = BoostedModel.load(spark, trained)
    scored = _predict(
        matrices.build_main_matrix(spark, source, only=is_test()), model, cutoff
    )
    _write_predictions_and_reports(
        output, scored, success_rate=_predicted_success_rate(scored)
    )
    return scored.select(
        KEY, "probability", "predicted", F.lit(model.n_trees).alias("rounds")
    )


def campaign_cv_refit_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Predict success, selecting the number of trees by 5-fold cross-validated AUC."""
    require_empty_output(spark, output)
    matrix = matrices.build_main_matrix(spark, source)
    settings = REFITTED_MODEL.limited_to(rounds)
    early_stopping = EarlyStopping("auc", patience=40)
    result = train(
        matrix, settings, n_folds=5, metrics=["error_rate"], stopping=early_stopping
    )
    model = result.best_model()
    scored = _predict(matrix, model, TUNED_CUTOFF)
    _write_predictions_and_reports(
        output, scored, fold_curve=result.fold_curve(), importance=model.importance()
    )
    cv_columns = result.verdict.columns("cv_auc")
    return scored.select(KEY, "split", "probability", "predicted", *cv_columns)


def campaign_keyword_boost_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Predict success from keyword terms and sizes, stopping early on cross-validated error."""
    require_empty_output(spark, output)
    matrix = matrices.build_keyword_matrix(spark, source)
    settings = KEYWORD_MODEL.limited_to(rounds)
    result = train(
        matrix, settings, n_folds=5, stopping=EarlyStopping("error_rate", patience=40)
    )
    model = result.best_model()
    scored = _predict(matrix, model, cutoff=0.5)
    top_features = top_k(model.importance(), "gain", 20, ties=["feature"])
    _write_predictions_and_reports(
        output, scored, fold_curve=result.fold_curve(), importance=top_features
    )
    cv_columns = result.verdict.columns("cv_error")
    return scored.select(KEY, "split", "probability", "predicted", *cv_columns)
