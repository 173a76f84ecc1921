"""Gradient boosting of multiple models in shared passes over the data.

MLlib's boosted trees lack second-order updates, regularization, exponential loss and missing value
support, and train one model at a time. Here, each Spark job grows one level of the current tree
for *all* models, such as the folds of a cross-validation. Tasks aggregate their rows' gradients
and Hessians into per-node histograms, which are merged to select splits. The lower levels of deep
trees are all grown in a single job.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD

from foresift.boosting import subtrees
from foresift.boosting.forest import (
    Forest,
    SplitRules,
    sort_nodes,
    should_evaluate_all_splits,
)
from foresift.boosting.growth import TreeGrower, LineSample, Sample
from foresift.boosting.histograms import Tally, better_splits, split_into_bands
from foresift.boosting.merging import FAN_IN, Levels, HistogramMerger, HistogramKey
from foresift.boosting.settings import BoostSettings, ModelSpec
from foresift.boosting.shards import (
    TEAM_MARGINS,
    IterativeRDD,
    Shard,
    TrainingTable,
    choose_rows_per_shard,
)
from foresift.boosting.stage import BoostingStage
from foresift.boosting.subtrees import Samples, SubtreeSpec

logger = logging.getLogger(__name__)

ROUNDS_PER_STAGE = 50
MAX_STAGE_NODES = 1 << 22
CELLS_PER_PART = 1 << 24
# Cost of sampling a row and computing its derivatives, in units of descending one tree level.
SAMPLING_COST = 4
# Cost of a ``LineSample`` step relative to a ``Sample`` step.
LINE_COST = 1 / 16

ModelGroup = dict[int, ModelSpec]


def _teams(specs: Sequence[ModelSpec], size: int) -> list[ModelGroup]:
    families = defaultdict(list)
    for model_idx, spec in enumerate(specs):
        families[spec.settings.family].append((model_idx, spec))
    return [
        dict(family[i : i + size])
        for family in families.values()
        for i in range(0, len(family), size)
    ]


def _sample_type(depth: int, n_rows: int) -> type:
    """Choose the sample representation for a shard. This never affects the fitted trees."""
    is_shallow = depth < subtrees.MIN_SHARED_LEVELS + subtrees.MIN_SUBTREE_LEVELS
    return (
        LineSample
        if is_shallow and should_evaluate_all_splits(1 << depth, depth, n_rows)
        else Sample
    )


def _draw(
    kind: type, teams: Sequence[ModelGroup], round_no: int, shard: Shard
) -> Samples:
    return {
        group_idx: kind.draw(shard, group, round_no)
        for group_idx, group in enumerate(teams)
    }


def _descend(rules: Mapping[int, SplitRules], samples: Samples) -> Samples:
    return {
        group_idx: samples[group_idx].descend(rules[group_idx]) for group_idx in rules
    }


def _tally(levels: Levels, samples: Samples) -> Iterator[tuple[HistogramKey, Tally]]:
    for group_idx, level in levels.items():
        for band_idx, histogram in enumerate(samples[group_idx].tallies(level)):
            yield (group_idx, band_idx), histogram


class Booster:
    """Trains ``specs`` together on one table, as one of ``n_concurrent`` boosters in a session.

    Margins are checkpointed between stages; all other state is derived from them and the trees.
    Recovering from a lost executor takes one pass of its rows through the current stage's trees.
    """

    def __init__(
        self, table: TrainingTable, specs: Sequence[ModelSpec], n_concurrent: int = 1
    ) -> None:
        if not table.class_sizes:
            logger.warning(
                "There are no labelled rows to learn from; all scores will be equal."
            )

        def count_rows(target: int, spec: ModelSpec) -> int:
            sizes = table.class_sizes
            return sum(
                n
                for fold, label, n in sizes
                if label == target and spec.learns_from(fold)
            )

        self.base_margins = [
            spec.settings.base_margin(count_rows(1, spec), count_rows(0, spec))
            for spec in specs
        ]
        self._table = table
        self._fits = specs
        self._n_done = 0
        self._sizes = table.edges.sizes(table.n_features)
        self._n_concurrent = n_concurrent
        self._task_rows = max(math.ceil(table.n_rows / table.n_tasks), 1)
        depth = max(spec.settings.max_depth for spec in specs)
        shard_rows = choose_rows_per_shard(len(specs), depth)
        self._sample_type = _sample_type(depth, min(shard_rows, self._task_rows))
        self._teams = _teams(
            specs, max(TEAM_MARGINS // min(shard_rows, self._task_rows), 1)
        )
        shards = table.shards(self.base_margins, shard_rows)
        self._shards = IterativeRDD(shards, self._task_rows * len(specs))

    def advance(self, last_round: int) -> BoostingStage:
        """Train the next stage, ending no later than ``last_round``.

        A stage's trees are sent to every task, so stages are shorter for many or deep models.
        """
        depth = max(spec.settings.max_depth for spec in self._fits)
        nodes_per_round = sum(2 << spec.settings.max_depth for spec in self._fits)
        n_rounds = min(max(MAX_STAGE_NODES // nodes_per_round, 1), ROUNDS_PER_STAGE)
        initial_shards, trees = self._shards.cached(), {}
        if self._n_done:
            initial_shards.checkpoint()
        for round_no in range(self._n_done + 1, last_round + 1)[:n_rounds]:
            samples = IterativeRDD(
                self._shards.read(depth), self._task_rows * len(self._fits)
            )
            trees[round_no] = self._grow(samples, round_no, depth)
            self._shards.apply(
                partial(Shard.with_trees, forest=Forest(trees[round_no])), depth
            )
        self._n_done += len(trees)
        return BoostingStage(trees, self._fits, initial_shards, self._table.n_rows)

    def measure_held_out(self, metrics: Sequence[str]) -> pd.DataFrame:
        """Evaluate each model on its held-out fold at the current round."""
        stage = BoostingStage(
            {self._n_done: None}, self._fits, self._shards.read(), self._table.n_rows
        )
        return stage.measure(metrics, sides=[True])

    def close(self) -> None:
        """Release the data cached on the executors."""
        self._shards.close()

    def _widest(self, settings: BoostSettings) -> int:
        """Return an upper bound on the nodes aggregated per level. A split needs at least 2 rows."""
        return min(1 << max(settings.max_depth - 2, 0), self._table.n_rows // 2 + 1)

    def _plant(self, group: ModelGroup, round_no: int) -> TreeGrower:
        settings = [spec.settings for spec in group.values()]
        features = settings[0].draw_features(round_no, self._table.n_features)
        n_vectors = (
            min(self._table.n_tasks, FAN_IN) * len(group) * self._widest(settings[0])
        )
        n_dense = len(self._table.edges.numbers)
        width = max(CELLS_PER_PART // n_vectors, 1)
        return TreeGrower(
            settings, split_into_bands(features, self._sizes, n_dense, width)
        )

    def _grow(self, samples: IterativeRDD, round_no: int, max_depth: int) -> np.ndarray:
        """Grow one round's trees, running one Spark job per distributed level."""
        growers = [self._plant(group, round_no) for group in self._teams]
        cost = LINE_COST if self._sample_type is LineSample else 1
        samples.apply(
            partial(_draw, self._sample_type, self._teams, round_no),
            SAMPLING_COST * cost,
        )
        levels = {i: grower.level for i, grower in enumerate(growers)}
        n_histograms = sum(len(level.bands) for level in levels.values())
        merger = HistogramMerger(self._table.n_tasks, n_histograms, self._n_concurrent)
        depth, subtree_nodes = 0, []
        with closing(samples), closing(merger):
            while levels and self._table.n_rows:
                samples_rdd = samples.read_before(max_depth - depth - 1)
                if subtree_nodes := self._grow_subtrees(samples_rdd, growers, depth):
                    break
                best_splits = self._find_splits(samples_rdd, merger, levels)
                rules = {
                    i: growers[i].split(splits) for i, splits in best_splits.items()
                }
                levels = {i: growers[i].level for i in rules if growers[i].level}
                samples.apply(partial(_descend, {i: rules[i] for i in levels}), cost)
                depth += 1
        trees = [grower.nodes() for grower in growers]
        for nodes, group in zip(trees, self._teams):
            nodes["tree"] = np.take(list(group), nodes["tree"])
        return sort_nodes(np.concatenate(trees + subtree_nodes))

    def _grow_subtrees(
        self, samples: RDD[Samples], growers: Sequence[TreeGrower], depth: int
    ) -> list:
        """Return node tables from ``depth`` down, or [] if that level should stay distributed."""
        grow_locally = subtrees.should_grow_locally(
            [spec.settings for spec in self._fits], depth
        )
        if not (
            grow_locally and subtrees.subtrees_fit_in_tasks(samples, self._table.n_rows)
        ):
            return []
        pending = {}
        for group_idx, (group, grower) in enumerate(zip(self._teams, growers)):
            if level := grower.level:
                roots = grower.hand_over()
                roots["tree"] = np.take(list(group), roots["tree"])
                for slot, root in zip(level.slots.tolist(), roots):
                    pending[group_idx, slot] = SubtreeSpec(
                        root, group[root["tree"]].settings, level.bands
                    )
        return subtrees.grow_subtrees(samples, pending)

    def _find_splits(
        self, samples: RDD[Samples], merger: HistogramMerger, levels: Levels
    ) -> dict:
        """Return the best split per node for each model group. Ties go to the first feature."""
        band_splits = merger.splits(samples.flatMap(partial(_tally, levels)), levels)
        best = {}
        for group_idx, band_idx in sorted(band_splits):
            candidates = band_splits[group_idx, band_idx]
            best[group_idx] = better_splits(best.get(group_idx, candidates), candidates)
        return best
