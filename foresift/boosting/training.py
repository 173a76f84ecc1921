"""Train boosted models with holdout sets, cross-validation and early stopping.

The main model and all fold models are trained in the same passes. A model's first n trees do not
depend on later ones, so refitting with the best number of rounds is equivalent to truncating the
main model.
"""

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.boosting.booster import Booster
from foresift.boosting.ensemble import BoostedModel
from foresift.boosting.settings import HOLDOUT_FOLD, BoostSettings, ModelSpec
from foresift.boosting.shards import TrainingTable
from foresift.boosting.stage import CURVE_KEY
from foresift.models.matrix import FeatureMatrix
from foresift.operators.bounded import local_table
from foresift.operators.sampling import assign_stratified_folds
from foresift.session import materialize

MIN_ROUNDS_BETWEEN_EVALS = 5


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The earliest round with the best metric value, and the round that triggered a stop, if any."""

    best_round: int
    best_value: float | None
    stop_round: int | None

    def columns(self, value_name: str) -> list[Column]:
        """Return ``best_round`` and the best metric value as literal columns."""
        value_col = F.lit(self.best_value).cast("double").alias(value_name)
        return [F.lit(self.best_round).alias("best_round"), value_col]


@dataclass(frozen=True)
class EarlyStopping:
    """Stop training once ``metric`` has not improved for ``patience`` rounds.

    The metric is "auc" or a key of ``stage.LOSSES``. With cross-validation it is averaged over the
    held-out folds. Otherwise it is computed on the holdout set, falling back to the training rows.
    """

    metric: str
    patience: int

    def judge(self, values: Iterable[float]) -> EarlyStoppingResult:
        """Apply the stopping rule to metric values from round 1 on. NaN is never an improvement."""
        sign = -1 if self.metric == "auc" else 1
        best_round = 1
        best_value = None
        best_loss = math.inf
        for round_no, value in enumerate(values, start=1):
            if sign * value < best_loss:
                best_round = round_no
                best_value = value
                best_loss = sign * value
            if round_no - best_round >= self.patience:
                return EarlyStoppingResult(best_round, best_value, round_no)
        return EarlyStoppingResult(best_round, best_value, None)

    def next_look(
        self, last_result: EarlyStoppingResult | None, completed_rounds: int
    ) -> int:
        """Return the next round at which to evaluate the stopping rule."""
        best_round = last_result.best_round if last_result else 1
        return max(
            best_round + self.patience, completed_rounds + MIN_ROUNDS_BETWEEN_EVALS
        )


@dataclass(frozen=True)
class TrainingResult:
    """The result of ``train``. In ``history``, fit 0 is the main model and fit k holds out fold k."""

    model: BoostedModel
    fold_models: Sequence[BoostedModel]
    rows: DataFrame
    metrics: Sequence[str]
    history: pd.DataFrame
    verdict: EarlyStoppingResult | None

    def best_model(self) -> BoostedModel:
        """Return the main model, truncated to the best round if early stopping was used."""
        return (
            self.model.first_trees(self.verdict.best_round)
            if self.verdict
            else self.model
        )

    def curve(self) -> DataFrame:
        """Return the main model's metrics per ``round_no`` for the "fit" and "holdout" series."""
        main_history = self.history[self.history["fit_no"] == 0]
        return self._report(main_history, self.metrics, {False: "fit", True: "holdout"})

    def fold_curve(self) -> DataFrame:
        """Return each metric's mean and standard deviation across folds for "train" and "test"."""
        fold_history = self.history[self.history["fit_no"] > 0]
        grouped = fold_history.groupby(["round_no", "held_out"])[list(self.metrics)]
        stats = (
            grouped.mean()
            .add_prefix("mean_")
            .join(grouped.std(ddof=0).add_prefix("std_"))
        )
        return self._report(
            stats.reset_index(), stats.columns, {False: "train", True: "test"}
        )

    def out_of_fold_scores(self) -> DataFrame:
        """Return each fold's rows with a ``probability`` from the model that held that fold out."""
        scored_dfs = (
            self.rows.where(F.col("fold") == fold).withColumn(
                "probability", model.probability()
            )
            for fold, model in enumerate(self.fold_models, start=1)
        )
        return reduce(DataFrame.unionByName, scored_dfs)

    def _report(
        self, pdf: pd.DataFrame, metric_cols: Iterable[str], series_names: dict
    ) -> DataFrame:
        schema_fields = [
            "round_no int",
            "series string",
            *(f"{name} double" for name in metric_cols),
        ]
        report_pdf = pdf.assign(series=pdf["held_out"].map(series_names))
        return local_table(self.rows.sparkSession, report_pdf, ", ".join(schema_fields))


def assign_folds(
    matrix: FeatureMatrix, n_folds: int, seed: int, holdout: Column | None = None
) -> FeatureMatrix:
    """Keep labelled rows and add a ``fold``: ``HOLDOUT_FOLD``, 1 to ``n_folds``, or 0 without folds."""
    labelled_df = matrix.rows.where(F.col("label").isNotNull())
    is_holdout = F.lit(False) if holdout is None else holdout
    flagged_df = labelled_df.withColumn(
        "fold", F.when(is_holdout, HOLDOUT_FOLD).otherwise(0)
    )
    if not n_folds:
        return matrix.with_rows(flagged_df)
    cv_df = assign_stratified_folds(
        flagged_df.where("fold = 0"), matrix.key, "label", n_folds, seed
    )
    return matrix.with_rows(
        materialize(cv_df.unionByName(flagged_df.where("fold != 0")))
    )


def _extract_model_trees(fit_no: int, round_trees: Sequence[np.ndarray]) -> np.ndarray:
    nodes = np.concatenate([trees[trees["tree"] == fit_no] for trees in round_trees])
    nodes["tree"] = np.cumsum(nodes["node_id"] == 1) - 1
    return nodes


def _monitored_metric_curve(history: pd.DataFrame, metric: str) -> pd.Series:
    held_out = history[history["held_out"]]
    candidates = (held_out[held_out["fit_no"] > 0], held_out)
    monitored = next((rows for rows in candidates if len(rows)), history)
    return monitored.groupby("round_no")[metric].mean()


def train(
    matrix: FeatureMatrix,
    settings: BoostSettings,
    *,
    n_folds: int = 0,
    holdout: Column | None = None,
    metrics: Sequence[str] = (),
    stopping: EarlyStopping | None = None,
) -> TrainingResult:
    """Train boosted trees on the labelled rows of ``matrix``, which should be materialized.

    Rows where ``holdout`` is true are used only for evaluation. If ``n_folds`` is set, the other
    rows are also split into that many class-stratified folds. ``metrics`` are recorded for every
    round. With folds and no holdout they are skipped for the main model, since the
    cross-validation metrics already estimate its performance.
    """
    metrics = list(dict.fromkeys([*metrics, *([stopping.metric] if stopping else [])]))
    fold_matrix = assign_folds(matrix, n_folds, settings.seed, holdout)
    table = TrainingTable.of(fold_matrix, settings.n_bins)
    first_fit = int(n_folds and holdout is None)
    booster = Booster(
        table,
        [ModelSpec(settings, fold) for fold in (HOLDOUT_FOLD, *range(1, n_folds + 1))],
    )
    trees = {}
    stage_metrics = []
    history = pd.DataFrame(columns=CURVE_KEY)
    stop_result = None
    with closing(booster):
        while len(trees) < settings.rounds and not (
            stop_result and stop_result.stop_round
        ):
            next_eval_round = (
                stopping.next_look(stop_result, len(trees))
                if stopping
                else settings.rounds
            )
            stage = booster.advance(min(next_eval_round, settings.rounds))
            trees |= stage.trees
            if metrics:
                stage_metrics.append(stage.measure(metrics, first_fit=first_fit))
                history = pd.concat(stage_metrics, ignore_index=True)
            if stopping:
                stop_result = stopping.judge(
                    _monitored_metric_curve(history, stopping.metric)
                )

    n_rounds = (
        stop_result.stop_round
        if stop_result and stop_result.stop_round
        else settings.rounds
    )
    round_trees = list(trees.values())[:n_rounds]
    model, *fold_models = (
        BoostedModel(
            settings,
            base_margin,
            table.edges,
            _extract_model_trees(fit_no, round_trees),
            matrix.names,
        )
        for fit_no, base_margin in enumerate(booster.base_margins)
    )
    history = history[history["round_no"] <= n_rounds]
    return TrainingResult(
        model, fold_models, fold_matrix.rows, metrics, history, stop_result
    )
