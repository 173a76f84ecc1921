"""Gradient histograms, which tasks emit instead of raw rows, and split finding on them.

A histogram ``table`` holds, for each node, a vector of gradient sums and a vector of hessian sums,
with one cell per bin of a feature band (a group of features). Sums are integer multiples of
``FIXED_POINT_UNIT``, so they are independent of partitioning and merge order, and subtracting one
child's histogram from its parent's gives exactly the sibling's.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from foresift.boosting.binning import MAX_BINS, Block

FIXED_POINT_UNIT = 2.0**-20
# Search nodes in batches small enough for their arrays to fit in the CPU cache.
CELLS_PER_SEARCH = 1 << 14
# Features share a joint histogram while their bin combinations are few, and far fewer than rows.
MAX_JOINT_CELLS, ROWS_PER_JOINT_CELL = 1 << 12, 8
SPLIT_DTYPE = np.dtype(
    [(name, np.int32) for name in ("feature_index", "bin", "missing_right")]
    + [(name, float) for name in ("score", "gain")]
    + [(name, float, 2) for name in ("gradient", "cover")]
)


@dataclass(frozen=True)
class FeatureBand:
    """A group of ``features`` with cell offsets in ``bounds``. Cell 0 holds the node total."""

    features: np.ndarray
    bounds: np.ndarray
    has_terms: bool

    @property
    def width(self) -> int:
        """The number of histogram cells per node."""
        return int(self.bounds[-1])

    @property
    def n_tallied(self) -> int:
        """The maximum cells a ``Tally`` stores per node. Bins for absent terms are never stored."""
        return self.width - len(self.features) * self.has_terms


def split_into_bands(
    features: np.ndarray, bin_counts: np.ndarray, n_dense: int, width: int
) -> list[FeatureBand]:
    """Split sorted features into bands of about ``width`` cells, never mixing dense and sparse."""
    sizes = bin_counts.take(features)
    split_points = (
        np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // width + (features >= n_dense))
        )
        + 1
    )
    return [
        FeatureBand(
            group,
            np.append(1, bin_counts[group]).cumsum(),
            has_terms=bool(group[0] >= n_dense),
        )
        for group in np.split(features, split_points)
    ]


def downcast_integers(array: np.ndarray) -> np.ndarray:
    """Cast integer values to int32 if they fit, otherwise to int64."""
    fits_int32 = max(array.max(initial=0), -array.min(initial=0)) < 2**31
    return array.astype(np.int32 if fits_int32 else np.int64, order="C", copy=False)


def _sum_by(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, places, values)
    return sums


def _bundle_features(bin_counts: Sequence[int], max_cells: int) -> Iterator[slice]:
    """Yield slices that contain either one feature or at most ``max_cells`` bin combinations."""
    start = 0
    for end in range(1, len(bin_counts) + 1):
        if end == len(bin_counts) or math.prod(bin_counts[start : end + 1]) > max_cells:
            yield slice(start, end)
            start = end


@dataclass(frozen=True)
class Tally:
    """A partial histogram. For sparse term features, only the non-empty ``cells`` are stored.

    A stored cell's index is its offset in the band times the number of nodes, plus the node index.
    """

    sums: np.ndarray
    cells: np.ndarray | None = None

    def __add__(self, other: "Tally") -> "Tally":
        if self.cells is None:
            return Tally(
                downcast_integers(np.add(self.sums, other.sums, dtype=np.int64))
            )
        indices, cells = pd.factorize(np.append(self.cells, other.cells))
        combined = np.hstack([self.sums, other.sums], dtype=np.int64)
        return Tally(
            downcast_integers(
                np.stack([_sum_by(indices, row, len(cells)) for row in combined])
            ),
            cells,
        )

    def table(self, n_nodes: int, band: FeatureBand) -> np.ndarray:
        """Return the dense histogram, indexed by node, statistic (gradient or hessian) and cell."""
        if self.cells is None:
            return self.sums
        histogram = np.zeros((n_nodes, 2, band.width), self.sums.dtype)
        histogram[self.cells % n_nodes, :, self.cells // n_nodes] = self.sums.T
        return histogram


class HistogramBuilder:
    """Builds histograms for selected ``rows`` of a block, grouped by their zero-based ``nodes``.

    ``derivatives`` stores each row's gradient as the real part and its hessian as the imaginary
    part, so a single pass accumulates both.
    """

    def __init__(
        self,
        block: Block,
        rows: np.ndarray,
        nodes: np.ndarray,
        derivatives: np.ndarray,
        n_nodes: int,
    ) -> None:
        self._block = block
        self._rows = rows
        self._nodes = nodes
        self._sums = derivatives
        self._totals = _sum_by(nodes, derivatives, n_nodes)

    def tallies(self, bands: Sequence[FeatureBand]) -> Iterator[Tally]:
        """Yield the partial histogram of each band."""
        n_dense = sum(not band.has_terms for band in bands)
        yield from map(self._number_tally, bands[:n_dense])
        if bands[n_dense:]:
            yield from self._term_tallies(bands[n_dense:])

    def _number_tally(self, band: FeatureBand) -> Tally:
        columns = [self._block.dense[feature] for feature in band.features]
        column_sums = self._count_lines(columns, np.diff(band.bounds).tolist())
        histogram = np.hstack([self._totals[:, None], *column_sums])
        return Tally(
            downcast_integers(
                histogram.view(float).reshape(-1, band.width, 2).swapaxes(1, 2)
            )
        )

    def _count_lines(
        self, columns: list[np.ndarray], bin_counts: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield each column's sums by node and bin code. Codes must be below its bin count."""
        max_cells = min(
            len(self._rows) // (len(self._totals) * ROWS_PER_JOINT_CELL),
            MAX_JOINT_CELLS,
        )
        for bundle in _bundle_features(bin_counts, max_cells):
            yield from self._count_jointly(columns[bundle], bin_counts[bundle])

    def _count_jointly(
        self, columns: list[np.ndarray], bin_counts: list[int]
    ) -> list[np.ndarray]:
        """Build a joint histogram in one pass and return each column's sums by node and code."""
        n_nodes = len(self._totals)
        n_cells = math.prod(bin_counts)
        codes = columns[0]
        for column, n_bins in zip(columns[1:], bin_counts[1:]):
            codes = codes * np.uint16(n_bins) + column
        indices = self._nodes * n_cells
        indices += codes.take(self._rows)
        joint = _sum_by(indices, self._sums, n_nodes * n_cells)
        marginals = []
        for n_bins in bin_counts[:-1]:
            joint = joint.reshape(n_nodes, n_bins, -1)
            marginals.append(joint.sum(axis=2))
            joint = joint.sum(axis=1)
        return [*marginals, joint.reshape(n_nodes, -1)]

    def _term_tallies(self, bands: Sequence[FeatureBand]) -> Iterator[Tally]:
        """Build one histogram over the concatenated sparse bands, then split it by band."""
        n_nodes = len(self._totals)
        band_offsets = np.cumsum([0, *(band.width for band in bands)])
        # Terms not sampled for this tree map to overflow cells after the last band.
        feature_offsets = np.full(bands[-1].features[-1] + 2, band_offsets[-1])
        for band, offset in zip(bands, band_offsets):
            feature_offsets[band.features] = offset + band.bounds[:-1]
        width = int(band_offsets[-1]) + MAX_BINS
        if n_nodes * width <= len(self._rows):
            sums = self._count_by_position(feature_offsets, width)
            # Every row's hessian is at least one fixed-point unit, so this finds all non-empty cells.
            sums = sums.take(cells := np.flatnonzero(sums.imag > 0))
        else:
            row_indices, terms, bins = self._block.terms_of(self._rows)
            codes = (
                feature_offsets.take(terms, mode="clip") + bins
            ) * n_nodes + self._nodes.take(row_indices)
            indices, cells = pd.factorize(codes, sort=True)
            sums = _sum_by(indices, self._sums.take(row_indices), len(cells))
        split_points = cells.searchsorted(band_offsets * n_nodes)
        for offset, band_slice in zip(
            band_offsets * n_nodes, map(slice, split_points, split_points[1:])
        ):
            band_sums = (
                np.append(self._totals, sums[band_slice]).view(float).reshape(-1, 2).T
            )
            band_cells = np.append(np.arange(n_nodes), cells[band_slice] - offset)
            yield Tally(downcast_integers(band_sums), downcast_integers(band_cells))

    def _count_by_position(self, feature_offsets: np.ndarray, width: int) -> np.ndarray:
        """Build a dense histogram, treating each term position (first, second, ...) as a column.

        Terms at later positions, which few rows have, are accumulated individually.
        """
        block = self._block
        n_nodes = len(self._totals)
        columns = self._block.term_lines
        sums = np.zeros(n_nodes * width, complex)
        column_sums = self._count_lines(
            [col.codes for col in columns], [len(col.bins) for col in columns]
        )
        for column, bin_sums in zip(columns, column_sums):
            cells = feature_offsets.take(column.features, mode="clip") + column.bins
            # Only overflow cells after the last band can repeat, and those are never read.
            sums.reshape(width, n_nodes)[cells] += bin_sums.T
        long_rows = np.flatnonzero(
            (np.diff(block.term_bounds) > len(columns)).take(self._rows)
        )
        row_indices, terms, bins = block.terms_of(
            self._rows.take(long_rows), skip=len(columns)
        )
        row_indices = long_rows.take(row_indices)
        indices = (
            feature_offsets.take(terms, mode="clip") + bins
        ) * n_nodes + self._nodes.take(row_indices)
        np.add.at(sums, indices, self._sums.take(row_indices))
        return sums


def find_best_splits(
    table: np.ndarray, band: FeatureBand, l2: np.ndarray, min_child_weight: np.ndarray
) -> np.ndarray:
    """Find the split with the highest second-order gain for each node (Chen and Guestrin, 2016).

    Missing numeric values are tried on both sides; an absent term counts as zero and goes left.
    The gain is negative if no split gives both children at least ``min_child_weight``. Returns
    ``SPLIT_DTYPE`` records that include the ``gradient`` and ``cover`` of both children.
    """
    sizes = np.diff(band.bounds, prepend=0)
    first_cells = (band.bounds - sizes).repeat(sizes)
    last_cells = (band.bounds - 1).repeat(sizes)
    features = np.append(0, band.features).repeat(sizes)

    def search_batch(
        hist: np.ndarray, penalty: np.ndarray, min_weight: np.ndarray
    ) -> np.ndarray:
        def score_splits(right: np.ndarray) -> np.ndarray:
            left = total - right
            scores = left[0] ** 2 / (abs(left[1]) + penalty) + right[0] ** 2 / (
                right[1] + penalty
            )
            return np.where(np.minimum(left[1], right[1]) >= min_weight, scores, -1.0)

        hist = hist.swapaxes(0, 1).astype(np.int64, order="C")
        cumulative = hist.cumsum(axis=2)
        total = hist[:, :, :1] * FIXED_POINT_UNIT
        right = (
            cumulative.take(last_cells, axis=2) - cumulative + hist
        ) * FIXED_POINT_UNIT
        scores = score_splits(right)
        missing_right = np.zeros(hist.shape[1:], bool)
        with_missing = np.flatnonzero(hist[1].any(axis=0).take(first_cells))
        alt_scores = score_splits(
            right[:, :, with_missing]
            + hist.take(first_cells[with_missing], axis=2) * FIXED_POINT_UNIT
        )
        missing_right[:, with_missing] = alt_scores > scores[:, with_missing]
        scores[:, with_missing] = np.maximum(alt_scores, scores[:, with_missing])
        nodes = np.arange(len(scores))
        best = np.where(hist[1] > 0, scores, -2.0).argmax(axis=1)

        splits = np.zeros(len(nodes), SPLIT_DTYPE)
        splits["feature_index"], splits["bin"] = (
            features[best],
            best - first_cells[best],
        )
        splits["missing_right"], splits["score"] = (
            missing_right[nodes, best],
            scores[nodes, best],
        )
        splits["gain"] = splits["score"] - (total[0] ** 2 / (total[1] + penalty))[:, 0]
        missing_sums = (
            hist[:, nodes, first_cells[best]]
            * splits["missing_right"]
            * FIXED_POINT_UNIT
        )
        right = right[:, nodes, best] + missing_sums
        splits["gradient"], splits["cover"] = np.stack(
            [total[:, :, 0] - right, right], axis=2
        )
        return splits

    batch_size = max(CELLS_PER_SEARCH // band.width, 1)
    arrays = (
        table,
        np.maximum(l2, FIXED_POINT_UNIT)[:, None],
        np.maximum(min_child_weight, FIXED_POINT_UNIT)[:, None],
    )
    batches = (
        np.split(array, range(batch_size, len(table), batch_size)) for array in arrays
    )
    return np.concatenate(list(map(search_batch, *batches)))


def better_splits(leading: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Return the higher-scoring split for each node. Ties go to ``leading``, the earlier band."""
    return np.where(found["score"] > leading["score"], found, leading)
