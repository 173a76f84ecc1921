"""Level-wise tree growth for one boosting round of a group of similar models.

Siblings that may still be split form a *pair*. Pair k uses *slot* 2k for the node with the smaller
cover and 2k + 1 for the larger; a root forms a pair by itself. Only rows in even slots are
aggregated. The larger node's histogram is derived by subtracting its sibling's from its parent's.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from foresift.boosting.binning import Block
from foresift.boosting.forest import LEAF, NODE_DTYPE, SplitRules, build_node_table
from foresift.boosting.histograms import (
    FIXED_POINT_UNIT,
    FeatureBand,
    HistogramBuilder,
    Tally,
    find_best_splits,
    downcast_integers,
)
from foresift.boosting.settings import BoostSettings, ModelSpec
from foresift.boosting.shards import Shard

CLOSED_SLOT = -1
GROWTH_PARAMS = (
    "rate",
    "max_depth",
    "max_splits",
    "min_child_weight",
    "min_gain",
    "l2",
)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes to split: their slots, parent indices in the previous level, and regularization."""

    bands: Sequence[FeatureBand]
    slots: np.ndarray
    parents: np.ndarray
    l2: np.ndarray
    min_child_weight: np.ndarray
    is_last: bool

    @property
    def n_pairs(self) -> int:
        """The number of sibling pairs, each of which has one node aggregated from its rows."""
        return int(self.slots.max()) // 2 + 1

    @property
    def n_cells(self) -> int:
        """The maximum number of histogram cells produced by one task."""
        return self.n_pairs * sum(band.n_tallied for band in self.bands)

    def complete(
        self, band_idx: int, merged: Tally, parent_hists: np.ndarray | None
    ) -> np.ndarray:
        """Return a band's histograms for this level, from the merged sums and parent histograms."""
        smaller_hists = merged.table(self.n_pairs, self.bands[band_idx])
        hists = smaller_hists.take(self.slots >> 1, axis=0).astype(np.int64, copy=False)
        if len(larger := np.flatnonzero(self.slots & 1)):
            hists[larger] = (
                parent_hists.take(self.parents[larger], axis=0) - hists[larger]
            )
        return downcast_integers(hists)

    def search(self, band_idx: int, hists: np.ndarray) -> np.ndarray:
        """Find each node's best split within a feature band."""
        return find_best_splits(
            hists, self.bands[band_idx], self.l2, self.min_child_weight
        )


@dataclass(frozen=True)
class Sample:
    """The rows of a block that were sampled for a group's trees and have not reached a leaf."""

    block: Block
    rows: np.ndarray
    slots: np.ndarray
    derivatives: np.ndarray

    @classmethod
    def draw(cls, shard: Shard, group: dict[int, ModelSpec], round_no: int) -> "Sample":
        """Sample rows for each model's next tree, assign them to its root and compute derivatives."""
        settings = next(iter(group.values())).settings
        draws = settings.draw_lots(round_no, shard.hashes)
        sampled = [
            np.flatnonzero(spec.sees(draws, shard.folds)) for spec in group.values()
        ]
        margins = [
            shard.margins[model_idx].take(rows)
            for model_idx, rows in zip(group, sampled)
        ]
        rows = np.concatenate(sampled)
        derivatives = settings.derivatives(
            shard.labels.take(rows), np.concatenate(margins)
        )
        roots = np.arange(0, 2 * len(group), 2, dtype=np.int32).repeat(
            list(map(len, sampled))
        )
        return cls(shard.block, rows.astype(np.int32), roots, derivatives)

    def descend(self, rules: SplitRules) -> "Sample":
        """Route the rows to the next tree level."""
        slots = rules.descend(self.block, self.rows, self.slots.astype(np.int64))
        arrays = self.rows, slots, self.derivatives
        if len(active := np.flatnonzero(slots != CLOSED_SLOT)) < len(slots):
            arrays = (array.take(active) for array in arrays)
        return Sample(self.block, *arrays)

    def tallies(self, level: TreeLevel) -> Iterator[Tally]:
        """Build histograms for the smaller node of each pair, one feature band at a time."""
        selected = np.flatnonzero(self.slots & 1 == 0)
        rows, slots = (
            array.take(selected).astype(np.int64) for array in (self.rows, self.slots)
        )
        derivatives = self.derivatives.take(selected).astype(complex)
        return HistogramBuilder(
            self.block, rows, slots >> 1, derivatives, level.n_pairs
        ).tallies(level.bands)


@dataclass(frozen=True)
class LineSample:
    """A dense ``Sample`` for shallow trees on many rows, with a compact slot vector per model.

    Advancing whole vectors is fast enough that passes need no caching, and derivatives are only
    computed for the rows being aggregated. Rows outside the tree are set to ``CLOSED_SLOT``.
    """

    shard: Shard
    team: dict[int, ModelSpec]
    slots: np.ndarray

    @classmethod
    def draw(
        cls, shard: Shard, group: dict[int, ModelSpec], round_no: int
    ) -> "LineSample":
        """Sample rows for each model's next tree and assign them to its root."""
        settings = next(iter(group.values())).settings
        draws = settings.draw_lots(round_no, shard.hashes)
        is_sampled = np.stack(
            [spec.sees(draws, shard.folds) for spec in group.values()]
        )
        n_slots = len(group) << max(settings.max_depth - 1, 1)
        roots = np.arange(0, 2 * len(group), 2, dtype=np.min_scalar_type(n_slots))
        return cls(shard, group, (roots[:, None] + 1) * is_sampled.view(np.uint8) - 1)

    def descend(self, rules: SplitRules) -> "LineSample":
        """Route the rows to the next tree level."""
        return LineSample(
            self.shard, self.team, rules.descend_lines(self.shard.block, self.slots)
        )

    def tallies(self, level: TreeLevel) -> Iterator[Tally]:
        """Build histograms for the smaller node of each pair, one feature band at a time."""
        shard, parts = self.shard, []
        for (model_idx, spec), slots in zip(self.team.items(), self.slots):
            rows = np.flatnonzero(slots & 1 == 0)
            labels = shard.labels.take(rows)
            margins = shard.margins[model_idx].take(rows)
            parts.append(
                (
                    rows,
                    slots.take(rows) >> 1,
                    spec.settings.derivatives(labels, margins),
                )
            )
        columns = zip(zip(*parts), (np.int64, np.int64, complex))
        arrays = (np.concatenate(column, dtype=dtype) for column, dtype in columns)
        return HistogramBuilder(shard.block, *arrays, level.n_pairs).tallies(
            level.bands
        )


class TreeGrower:
    """Grows a model group's trees, where tree i belongs to model i. ``level`` is split next."""

    def __init__(
        self, settings: Sequence[BoostSettings], bands: Sequence[FeatureBand]
    ) -> None:
        self._limits = {
            name: np.array([getattr(s, name) for s in settings])
            for name in GROWTH_PARAMS
        }
        self._bands = bands
        self._n_splits = np.zeros(len(settings), np.int64)
        trees = np.arange(len(settings))
        self._layers = [
            build_node_table({"tree": trees, "node_id": 1, "feature_index": LEAF})
        ]
        self._enter(trees, 2 * trees, trees)

    def split(self, candidates: np.ndarray) -> SplitRules:
        """Apply the splits with enough gain and return rules routing rows to their next slots."""
        layer, level = self._layers[-1], self.level
        for name in ("gradient", "cover"):
            layer[name][self._open] = candidates[name].sum(axis=1)
        accepted = self._worthwhile(layer["tree"][self._open], candidates["gain"])
        for name in ("feature_index", "bin", "missing_right", "gain"):
            layer[name][self._open[accepted]] = candidates[name][accepted]

        parents = layer[self._open[accepted]]
        children = build_node_table(
            {
                "tree": parents["tree"].repeat(2),
                "node_id": (2 * parents["node_id"][:, None] + [0, 1]).ravel(),
                "depth": len(self._layers),
                "feature_index": LEAF,
                **{
                    name: candidates[name][accepted].ravel()
                    for name in ("gradient", "cover")
                },
            }
        )
        self._layers.append(children)
        is_open = self._may_split(children)
        is_pair_open = is_open.reshape(-1, 2).any(axis=1, keepdims=True)
        is_larger = candidates["cover"][accepted].argmax(axis=1, keepdims=True) == [
            0,
            1,
        ]
        slots = np.where(
            is_pair_open, 2 * (is_pair_open.cumsum(axis=0) - 1) + is_larger, CLOSED_SLOT
        )
        self._enter(
            np.flatnonzero(is_open), slots.ravel()[is_open], accepted.repeat(2)[is_open]
        )

        splits = np.zeros(2 * level.n_pairs, NODE_DTYPE)
        child_slots = np.full((len(splits), 2), CLOSED_SLOT, np.int32)
        splits[level.slots[accepted]], child_slots[level.slots[accepted]] = (
            parents,
            slots,
        )
        return SplitRules(splits, child_slots)

    def hand_over(self) -> np.ndarray:
        """Remove and return the current level's nodes, in order, to be grown as subtrees."""
        layer, self.level = self._layers.pop(), None
        self._layers.append(np.delete(layer, self._open))
        return layer[self._open]

    def nodes(self) -> np.ndarray:
        """Return all nodes with their output values computed."""
        nodes = np.concatenate(self._layers)
        rate, l2 = (self._limits[name][nodes["tree"]] for name in ("rate", "l2"))
        nodes["value"] = (
            -rate
            * nodes["gradient"]
            / np.maximum(nodes["cover"] + l2, FIXED_POINT_UNIT)
        )
        return nodes

    def _enter(
        self, open_idx: np.ndarray, slots: np.ndarray, parents: np.ndarray
    ) -> None:
        self._open, trees = open_idx, self._layers[-1]["tree"][open_idx]
        params = (self._limits[name][trees] for name in ("l2", "min_child_weight"))
        is_last = len(self._layers) >= self._limits["max_depth"].max()
        self.level = (
            TreeLevel(self._bands, slots, parents, *params, is_last)
            if len(open_idx)
            else None
        )

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        has_min_cover = (
            nodes["cover"] >= 2 * self._limits["min_child_weight"][nodes["tree"]]
        )
        return has_min_cover & (
            nodes["depth"] < self._limits["max_depth"][nodes["tree"]]
        )

    def _worthwhile(self, trees: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Select splits that exceed ``min_gain``, best first, up to each tree's ``max_splits``."""
        ranks = np.lexsort([-gains, trees]).argsort() - np.searchsorted(trees, trees)
        within_limit = self._n_splits[trees] + ranks < self._limits["max_splits"][trees]
        accepted = np.flatnonzero(
            within_limit & (gains > self._limits["min_gain"][trees] + FIXED_POINT_UNIT)
        )
        np.add.at(self._n_splits, trees[accepted], 1)
        return accepted
