"""Exact per-round metrics for a stage: the boosting rounds between two checkpoints.

The stage's trees are replayed over the rows, so a single pass evaluates all rounds and models. AUC
needs a second pass: scores are shuffled into ranges, each range is sorted independently, and the
per-range counts are accumulated in order.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product, starmap

import numpy as np
import pandas as pd
from pyspark import RDD

from foresift.boosting.forest import Forest
from foresift.boosting.settings import ModelSpec
from foresift.boosting.shards import Shard
from foresift.operators.metrics import MIN_PROBABILITY

CURVE_KEY = ["round_no", "fit_no", "held_out"]
# Ranges have equal width, so with skewed scores the largest holds many times this number of rows.
ROWS_PER_RANGE = 1 << 17
SCORES_PER_REDUCER = 1 << 23


def _true_class_probability(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.maximum(np.where(labels, scores, 1 - scores), MIN_PROBABILITY)


# Per-row loss for label y and score p, matching the definitions in ``binary_metrics``.
LOSSES = {
    "error_rate": lambda y, p: (p > 0.5) != y,
    "log_loss": lambda y, p: -np.log(_true_class_probability(y, p)),
    "deviance": lambda y, p: -2 * np.log(_true_class_probability(y, p)),
    "exponential_loss": lambda y, p: np.sqrt(
        _true_class_probability(1 - y, p) / _true_class_probability(y, p)
    ),
}


def _merge_summaries(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two summary arrays whose rows are (negated min score, max score, *sums)."""
    return np.hstack([np.maximum(one[:, :2], other[:, :2]), one[:, 2:] + other[:, 2:]])


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split non-negative integers into one row per byte, dropping all-zero high bytes."""
    n_bytes = math.ceil(int(values.max(initial=0)).bit_length() / 8)
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :n_bytes].T.copy()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    padded = np.zeros((planes.shape[1], 8), np.uint8)
    padded[:, : len(planes)] = planes.T
    return padded.view("<i8").ravel()


def _compress_scores(scores: np.ndarray) -> tuple:
    """Losslessly compress ascending scores by delta and run-length encoding their bit patterns."""
    bits = scores.view(np.int64)
    starts = np.flatnonzero(np.diff(bits, prepend=-1))
    deltas = np.diff(bits.take(starts), prepend=bits[:1])
    counts = np.diff(starts, append=len(bits))
    return int(bits[:1].sum()), _to_byte_planes(deltas), _to_byte_planes(counts - 1)


def _decompress_scores(runs: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Decode and concatenate compressed runs, returning each run's distinct scores and counts."""
    decoded = (
        (base + _from_byte_planes(deltas).cumsum(), 1 + _from_byte_planes(repeats))
        for base, deltas, repeats in runs
    )
    bits, counts = map(np.concatenate, zip(*decoded))
    return bits.view(float), counts


def _aggregate_auc_counts(
    positives: np.ndarray, negatives: np.ndarray, concordant_within: np.ndarray
) -> tuple:
    """Sum positives, negatives and concordant pairs over groups in ascending score order."""
    negatives_below = negatives.cumsum() - negatives
    return (
        positives.sum(),
        negatives.sum(),
        (positives * negatives_below + concordant_within).sum(),
    )


def _auc_counts_by_range(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the counts of ``_aggregate_auc_counts`` per range, decompressing one range at a time."""
    runs_by_range = defaultdict(list)
    for key, runs in entries:
        runs_by_range[key].append(runs)
    for (point, range_no), runs in runs_by_range.items():
        (neg_scores, neg_counts), (pos_scores, pos_counts) = map(
            _decompress_scores, zip(*runs)
        )
        order = neg_scores.argsort(kind="stable")
        neg_scores, cum_negatives = neg_scores.take(order), np.append(
            0.0, neg_counts.take(order).cumsum()
        )
        doubled_ranks = sum(
            cum_negatives.take(neg_scores.searchsorted(pos_scores, side))
            for side in ("left", "right")
        )
        yield point, (
            range_no,
            pos_counts.sum(),
            cum_negatives[-1],
            (pos_counts * doubled_ranks).sum() / 2,
        )


def _compute_auc(ranges: Iterable[tuple]) -> float:
    positives, negatives, concordant = _aggregate_auc_counts(
        *np.array(sorted(ranges)).T[1:]
    )
    return concordant / positives / negatives if positives and negatives else math.nan


def _replay_predictions(
    forests: Sequence[Forest | None],
    fits: dict[int, ModelSpec],
    sides: Sequence[bool],
    shard: Shard,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield labels and scores for each round, model and data split (training or held-out)."""
    folds = shard.folds
    eval_sets = [
        (
            fit_no,
            np.flatnonzero(
                folds == spec.test_fold if held_out else spec.learns_from(folds)
            ),
        )
        for (fit_no, spec), held_out in product(fits.items(), sides)
    ]
    for forest in forests:
        shard = shard.with_trees(forest) if forest else shard
        for fit_no, rows in eval_sets:
            scores = fits[fit_no].settings.probabilities(
                shard.margins[fit_no].take(rows)
            )
            yield shard.labels.take(rows), scores


@dataclass(frozen=True)
class BoostingStage:
    """Consecutive boosting rounds, each mapped to a node table with one ``tree`` per model.

    A round mapped to ``None`` is already included in the margins of ``shards_before``.
    """

    trees: dict[int, np.ndarray | None]
    fits: Sequence[ModelSpec]
    shards_before: RDD[Shard]
    n_rows: int

    def measure(
        self,
        metrics: Sequence[str],
        first_fit: int = 0,
        sides: Sequence[bool] = (False, True),
    ) -> pd.DataFrame:
        """Compute the metrics by ``CURVE_KEY`` for each non-empty training and test set."""
        fits = dict(list(enumerate(self.fits))[first_fit:])
        forests = [
            None if nodes is None else Forest(nodes) for nodes in self.trees.values()
        ]
        replay = partial(_replay_predictions, forests, fits, sides)
        losses = {name: LOSSES[name] for name in metrics if name != "auc"}
        curve_points = pd.DataFrame(product(self.trees, fits, sides), columns=CURVE_KEY)

        def summarize(labels: np.ndarray, scores: np.ndarray) -> list[float]:
            loss_sums = (loss(labels, scores).sum() for loss in losses.values())
            return [
                -scores.min(initial=1),
                scores.max(initial=0),
                len(labels),
                *loss_sums,
            ]

        def add_shard(acc: np.ndarray, shard: Shard) -> np.ndarray:
            return _merge_summaries(
                acc, np.array(list(starmap(summarize, replay(shard))))
            )

        zero_value = np.array([summarize(np.empty(0), np.empty(0))] * len(curve_points))
        totals = self.shards_before.treeAggregate(
            zero_value, add_shard, _merge_summaries
        )
        negated_min_scores, max_scores, counts, *loss_sums = totals.T
        means = {
            name: total / np.maximum(counts, 1)
            for name, total in zip(losses, loss_sums)
        }
        metrics_pdf = curve_points.assign(**means)
        if "auc" in metrics:
            aucs = self._aucs(replay, -negated_min_scores, max_scores, counts.sum())
            metrics_pdf["auc"] = pd.Series(aucs, dtype=float)
        return metrics_pdf.loc[counts > 0, [*CURVE_KEY, *metrics]]

    def _aucs(
        self,
        replay: partial,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        n_scores: float,
    ) -> dict[int, float]:
        n_ranges = self.n_rows // ROWS_PER_RANGE + 1

        def bucket_scores(shard: Shard) -> Iterator[tuple]:
            for point, (labels, scores) in enumerate(replay(shard)):
                bounds = np.linspace(
                    min_scores[point], max_scores[point], n_ranges + 1
                )[1:-1]
                scores_by_class = (
                    np.sort(scores.compress(labels == label)) for label in (0, 1)
                )
                runs_by_class = (
                    np.split(class_scores, class_scores.searchsorted(bounds))
                    for class_scores in scores_by_class
                )
                for range_no, runs in enumerate(zip(*runs_by_class)):
                    if any(map(len, runs)):
                        yield (point, range_no), tuple(map(_compress_scores, runs))

        n_tasks = self.shards_before.getNumPartitions()
        n_reducers = max(math.ceil(n_scores / SCORES_PER_REDUCER), n_tasks)
        ranges = self.shards_before.flatMap(bucket_scores).partitionBy(n_reducers)
        range_counts = ranges.mapPartitions(_auc_counts_by_range)
        return range_counts.groupByKey(n_tasks).mapValues(_compute_auc).collectAsMap()
