"""Boosting hyperparameters: loss, tree shape, regularization and sampling."""

import math
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np

from foresift.boosting.binning import MAX_BINS
from foresift.boosting.forest import MAX_DEPTH
from foresift.boosting.histograms import FIXED_POINT_UNIT

HOLDOUT_FOLD = -1
MAX_EXPONENT = 10.0


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for second-order gradient boosting with a binary (0/1) label.

    ``min_child_weight`` is the minimum hessian sum in a leaf, ``min_gain`` the gain a split must
    exceed, and ``l2`` the penalty on leaf values. Each tree samples ``row_share`` of the rows and
    ``feature_share`` of the features. Positive rows are weighted by ``positive_weight``.
    ``base_score`` is the initial predicted probability and defaults to the weighted fraction of
    positive rows. Numeric features are split only at the edges of their ``n_bins`` quantile bins.
    """

    loss: Literal["logistic", "exponential"] = "logistic"
    rounds: int = 100
    rate: float = 0.3
    max_depth: int = 6
    max_splits: float = math.inf
    min_child_weight: float = 1.0
    min_gain: float = 0.0
    l2: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    positive_weight: float = 1.0
    base_score: float | None = None
    n_bins: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if self.loss not in ("logistic", "exponential"):
            raise ValueError(f"Unknown loss {self.loss!r}.")
        if self.rounds < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"Boosting needs at least one tree, of depth 1 to {MAX_DEPTH}."
            )
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "Shares of rows and features must be above 0 and at most 1."
            )
        if not 4 <= self.n_bins <= MAX_BINS:
            raise ValueError(f"A feature needs between 4 and {MAX_BINS} bins.")

    def limited_to(self, rounds: int | None) -> "BoostSettings":
        """Override ``rounds`` if given. A shorter run yields a prefix of a longer run's trees."""
        return self if rounds is None else replace(self, rounds=rounds)

    @property
    def family(self) -> tuple:
        """The settings that models must share to be batched in the same arrays."""
        return (
            self.loss,
            self.positive_weight,
            self.seed,
            self.feature_share,
            self.max_depth,
        )

    @property
    def odds_scale(self) -> float:
        """The factor that converts a margin to log-odds."""
        return 2.0 if self.loss == "exponential" else 1.0

    def base_margin(self, n_positive: int, n_negative: int) -> float:
        """Return the initial margin. A pseudocount of 0.5 per class keeps it finite."""
        odds = (self.positive_weight * n_positive + 0.5) / (n_negative + 0.5)
        if self.base_score is not None:
            odds = self.base_score / (1 - self.base_score)
        return math.log(odds) / self.odds_scale

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to positive-class probabilities."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-self.odds_scale * margins))

    def derivatives(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the gradient (real) and hessian (imaginary) in whole ``FIXED_POINT_UNIT``s."""
        if self.loss == "logistic":
            probs = self.probabilities(margins)
            gradient = probs - labels
            hessian = probs * (1 - probs)
        else:
            gradient_sign = 1 - 2 * labels
            hessian = np.exp((gradient_sign * margins).clip(max=MAX_EXPONENT))
            gradient = gradient_sign * hessian
        scale = (1 + (self.positive_weight - 1) * labels) / FIXED_POINT_UNIT
        packed = np.empty(len(labels), np.complex64)
        packed.real, packed.imag = np.rint(gradient * scale), np.maximum(
            np.rint(hessian * scale), 1
        )
        return packed

    def draw_lots(self, round_no: int, hashes: np.ndarray) -> np.ndarray:
        """Derive a uniform [0, 1) value from each row's key hash, so retries are deterministic."""
        _, multiplier = self._generator(round_no)
        return (hashes.view(np.uint64) * multiplier >> 32) / 2**32

    def draw_features(self, round_no: int, n_features: int) -> np.ndarray:
        """Sample the feature indices for one tree, in ascending order."""
        rng, _ = self._generator(round_no)
        n_sampled = max(round(self.feature_share * n_features), 1)
        return np.flatnonzero(rng.permutation(n_features) < n_sampled)

    def _generator(self, round_no: int) -> tuple[np.random.Generator, np.uint64]:
        rng = np.random.default_rng([self.seed, round_no])
        return rng, rng.integers(2**64, dtype=np.uint64) | 1


@dataclass(frozen=True)
class ModelSpec:
    """A model to train on all folds except ``HOLDOUT_FOLD`` and its ``test_fold``."""

    settings: BoostSettings
    test_fold: int = HOLDOUT_FOLD

    def learns_from(self, folds: np.ndarray | int) -> np.ndarray | bool:
        """Return whether each fold is part of the model's training set."""
        return (folds != HOLDOUT_FOLD) & (folds != self.test_fold)

    def sees(self, random_values: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return a mask of the training rows sampled for one tree."""
        return (random_values < self.settings.row_share) & self.learns_from(folds)
