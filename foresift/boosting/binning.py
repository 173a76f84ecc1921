"""Discretization of features into ordered bins for tree training and scoring.

Bin 0 is reserved for missing numeric values and absent terms. A value falls in bin b if it is at
least the feature's b-th edge (1-based) and below the next. A term's first edge is a count of 1.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foresift.models.matrix import FeatureMatrix
from foresift.operators.bounded import broadcast_if_small
from foresift.operators.ranking import running_totals
from foresift.session import materialize

MAX_BINS = 255
COUNT_VALUE_BITS = 32
MAX_ROW_BYTES = 1 << 25


@dataclass(frozen=True)
class BinEdges:
    """Bin edges for numeric features (``numbers``) and for term counts above 1 (``counts``).

    ``counts`` is one sorted array of packed codes: feature index in the high bits, count in the low.
    """

    numbers: list[list[float]]
    counts: np.ndarray

    def sizes(self, n_features: int) -> np.ndarray:
        """Return the number of bins for each feature."""
        n_bins = 2 + np.bincount(self.counts >> COUNT_VALUE_BITS, minlength=n_features)
        n_bins[: len(self.numbers)] = [len(edges) + 1 for edges in self.numbers]
        return n_bins

    def number_bins(self, numbers: pa.Array) -> np.ndarray:
        """Bin lists of numeric values into an array of shape (features, rows)."""
        values = (
            numbers.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.numbers))
            .T
        )
        bins = [np.searchsorted(*pair, "right") for pair in zip(self.numbers, values)]
        return np.where(np.isnan(values), 0, bins).astype(np.uint8, order="C")

    def term_bins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bin term counts, given parallel arrays of feature indices and counts."""
        codes = features.astype(np.int64) << COUNT_VALUE_BITS
        positions = self.counts.searchsorted(codes + counts.clip(min=0), "right")
        return (1 + positions - self.counts.searchsorted(codes)).astype(np.uint8)

    def threshold(self, feature: int, first_right_bin: int) -> float:
        """Return the split threshold. Rows with a smaller value go left."""
        if feature < len(self.numbers):
            return self.numbers[feature][first_right_bin - 1]
        code = int(feature) << COUNT_VALUE_BITS
        term_edges = (
            self.counts[self.counts.searchsorted(code) :][: first_right_bin - 1] - code
        )
        return term_edges.max(initial=1) - 0.5


def fit_bin_edges(matrix: FeatureMatrix, n_bins: int) -> BinEdges:
    """Compute the lower edges of each feature's quantile bins from exact ranks."""
    values = matrix.rows.select(
        F.posexplode("numbers").alias("feature", "value")
    ).dropna()
    terms = matrix.rows.select(F.inline(F.arrays_zip("indices", "counts"))).filter(
        "counts > 1"
    )
    counted = (
        values.union(terms)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    counts = materialize(counted)
    ranked = running_totals(
        counts, ["value"], {"last_rank": F.col("n_rows")}, by=["feature"]
    )
    totals = counts.groupBy("feature").agg(F.sum("n_rows").alias("total"))
    # Use the midrank so that a very frequent value gets its own bin.
    quantile = (F.col("last_rank") - F.col("n_rows") / 2) / F.col("total")
    # Reserve two bins: one for missing values and one for values below the smallest ranked value.
    bins = ranked.join(
        broadcast_if_small(totals, matrix.n_features), "feature"
    ).groupBy("feature", F.floor(quantile * (n_bins - 2)))
    numeric_edges = [[-sys.float_info.max] for _ in range(matrix.n_dense)]
    codes = []
    for feature, _, edge in sorted(bins.min("value").collect()):
        if feature < matrix.n_dense:
            numeric_edges[feature].append(edge)
        else:
            codes.append(feature << COUNT_VALUE_BITS | int(edge))
    return BinEdges(numeric_edges, np.array(codes, np.int64))


@dataclass(frozen=True)
class TermLine:
    """The k-th term of every row, dictionary-encoded as ``codes`` into ``features`` and ``bins``.

    Rows with no k-th term map to a (feature, bin) pair with bin 0.
    """

    codes: np.ndarray
    features: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, bins: np.ndarray) -> "TermLine":
        """Dictionary-encode the (feature, bin) pairs."""
        pairs, codes = np.unique(
            features.astype(np.int64) << 8 | bins, return_inverse=True
        )
        return cls(
            codes.astype(np.min_scalar_type(len(pairs))),
            pairs >> 8,
            pairs.astype(np.uint8),
        )


@dataclass(frozen=True)
class Block:
    """Binned features for the rows held by one task.

    ``dense`` has shape (features, rows). Terms use CSR layout, with ``term_bounds`` as row offsets.
    """

    dense: np.ndarray
    term_bounds: np.ndarray
    term_features: np.ndarray
    term_bins: np.ndarray

    @classmethod
    def of(
        cls, numbers: pa.Array, indices: pa.Array, counts: pa.Array, edges: BinEdges
    ) -> "Block":
        """Build a block by binning a batch of feature matrix rows."""
        offsets = indices.offsets.to_numpy()
        features = indices.flatten().to_numpy()
        term_bins = edges.term_bins(features, counts.flatten().to_numpy())
        return cls(
            edges.number_bins(numbers), offsets - offsets[0], features, term_bins
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Block":
        """Build a block from a record batch with the columns produced by ``to_arrow``."""
        dense, *terms = (
            batch[name].flatten().to_numpy() for name in ("dense", "terms", "bins")
        )
        offsets = batch["terms"].offsets.to_numpy()
        return cls(dense.reshape(len(batch), -1).T.copy(), offsets - offsets[0], *terms)

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate the rows of several blocks."""
        parts = (
            (b.dense, np.diff(b.term_bounds), b.term_features, b.term_bins)
            for b in blocks
        )
        dense, sizes, *terms = map(np.hstack, zip(*parts))
        return cls(dense, np.append(0, sizes.cumsum()), *terms)

    def part(self, rows: np.ndarray, features: np.ndarray) -> "Block":
        """Select the given rows and features, setting all other features to missing."""
        dense = np.zeros((len(self.dense), len(rows)), np.uint8)
        for feature in features[features < len(dense)]:
            dense[feature] = self.dense[feature].take(rows)
        row_idx, terms, bins = self.terms_of(rows)
        mask = np.isin(terms, features)
        offsets = np.bincount(row_idx[mask] + 1, minlength=len(rows) + 1).cumsum(
            dtype=np.int32
        )
        return Block(dense, offsets, terms[mask], bins[mask])

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert the block to Arrow columns with one entry per row."""
        return {
            "dense": pa.FixedSizeListArray.from_arrays(
                self.dense.T.ravel(), len(self.dense)
            ),
            "terms": pa.ListArray.from_arrays(self.term_bounds, self.term_features),
            "bins": pa.ListArray.from_arrays(self.term_bounds, self.term_bins),
        }

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return self.dense.shape[1]

    @cached_property
    def term_lines(self) -> list[TermLine]:
        """One ``TermLine`` per term position that is present in more than a third of the rows."""
        sizes, columns = np.diff(self.term_bounds), []
        while 3 * np.count_nonzero(present := sizes > len(columns)) > self.n_rows:
            idx, arrays = self.term_bounds[:-1] + len(columns), (
                self.term_features,
                self.term_bins,
            )
            columns.append(
                TermLine.of(*(arr.take(idx, mode="clip") * present for arr in arrays))
            )
        return columns

    @cached_property
    def _further_terms(self) -> tuple[np.ndarray, ...]:
        """The row, feature and bin of each overflow term not covered by ``term_lines``."""
        overflow_rows = np.flatnonzero(np.diff(self.term_bounds) > len(self.term_lines))
        row_idx, terms, bins = self.terms_of(overflow_rows, skip=len(self.term_lines))
        return overflow_rows.take(row_idx), terms, bins

    @cached_property
    def _known_lines(self) -> dict[int, np.ndarray]:
        """Cache of per-term bin vectors, capped at ``MAX_ROW_BYTES`` and excluded from pickling."""
        return {}

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_known_lines"
        }

    def for_many_passes(self) -> "Block":
        """Return a compact copy with ``term_lines`` precomputed, so they are cached with it."""
        features = self.term_features.astype(
            np.min_scalar_type(self.term_features.max(initial=0))
        )
        block = Block(self.dense, self.term_bounds, features, self.term_bins)
        vars(block)["term_lines"] = self.term_lines
        return block

    def line(self, feature: int) -> np.ndarray:
        """Return the bin vector (one bin per row) of a numeric or term feature."""
        if feature < len(self.dense):
            return self.dense[feature]
        if (vector := self._known_lines.get(feature)) is None:
            vector = self._line_of_term(feature)
            if (len(self._known_lines) + 1) * self.n_rows <= MAX_ROW_BYTES:
                self._known_lines[feature] = vector
        return vector

    def _line_of_term(self, feature: int) -> np.ndarray:
        vector = np.zeros(self.n_rows, np.uint8)
        for column in self.term_lines:
            for code in np.flatnonzero(column.features == feature).tolist():
                vector |= (column.codes == code).view(np.uint8) * column.bins[code]
        rows, features, bins = self._further_terms
        matches = np.flatnonzero(features == feature)
        vector[rows.take(matches)] = bins.take(matches)
        return vector

    def terms_of(self, rows: np.ndarray, skip: int = 0) -> tuple[np.ndarray, ...]:
        """Return (index in ``rows``, feature, bin) for each row's terms after the first ``skip``."""
        ends = self.term_bounds[1:].take(rows)
        sizes = ends - self.term_bounds.take(rows) - skip
        row_idx = np.arange(len(rows)).repeat(sizes)
        term_idx = np.arange(len(row_idx)) + (ends - sizes.cumsum()).take(row_idx)
        return row_idx, self.term_features.take(term_idx), self.term_bins.take(term_idx)

    def lines(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``dense`` extended with the requested terms, and each feature's index into it."""
        n_dense = len(self.dense)
        if not len(terms := np.unique(features[features >= n_dense])):
            return self.dense, features
        # Terms that were not requested are written to a trailing scratch vector.
        vector_idx = np.full(terms[-1] + 2, n_dense + len(terms))
        vector_idx[np.append(np.arange(n_dense), terms)] = np.arange(
            n_dense + len(terms)
        )
        vectors = np.zeros((vector_idx[-1] + 1, self.n_rows), np.uint8)
        flat_idx = (vector_idx * self.n_rows).take(self.term_features, mode="clip")
        flat_idx += np.arange(self.n_rows).repeat(np.diff(self.term_bounds))
        vectors[:n_dense], vectors.ravel()[flat_idx] = self.dense, self.term_bins
        return vectors, vector_idx.take(features)

    def has_room_for(self, features: np.ndarray) -> bool:
        """Return whether the bin vectors of the terms in ``features`` fit in ``MAX_ROW_BYTES``."""
        return (
            len(np.unique(features[features >= len(self.dense)])) * self.n_rows
            <= MAX_ROW_BYTES
        )

    def bins_at(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Look up the bin of each (row, feature) pair, given as parallel arrays."""
        bins = self.dense.take(features * self.n_rows + rows, mode="clip")
        if len(sparse_idx := np.flatnonzero(features >= len(self.dense))):
            row_idx, terms, term_bins = self.terms_of(rows[sparse_idx])
            is_match = terms == features[sparse_idx][row_idx]
            bins[sparse_idx] = 0
            bins[sparse_idx[row_idx[is_match]]] = term_bins[is_match]
        return bins
