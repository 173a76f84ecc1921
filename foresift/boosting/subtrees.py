"""Finishing deep trees in one job, with each node's rows brought together (Panda et al., 2009).

Far from the root, the histograms of a level outweigh its rows, and every level costs a job. Once
all nodes are small enough for a task, their rows are shuffled instead, and each node's subtree is
grown where its rows meet. The splits are those that further shared levels would have found.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

import numpy as np
from pyspark import RDD

from foresift.boosting.binning import Block
from foresift.boosting.growth import TreeGrower, Sample
from foresift.boosting.histograms import FeatureBand, better_splits
from foresift.boosting.settings import BoostSettings

# The shared levels spread the rows over nodes. A shuffle of rows pays only if it saves many more.
MIN_SHARED_LEVELS, MIN_SUBTREE_LEVELS = 3, 8
MAX_SUBTREE_ROWS = 1 << 19

Samples = dict[int, Sample]


@dataclass(frozen=True)
class SubtreeSpec:
    """A node that may still be split, with the settings and the features of its tree."""

    root: np.void
    settings: BoostSettings
    bands: Sequence[FeatureBand]

    def grow(self, parts: Iterable[tuple[Block, np.ndarray]]) -> np.ndarray:
        """Return the root and all nodes below it, given its rows and their derivatives."""
        blocks, derivatives = zip(*parts)
        block = Block.joined(blocks)
        rows = np.arange(block.n_rows)
        sample = Sample(block, rows, np.zeros_like(rows), np.concatenate(derivatives))
        n_levels = self.settings.max_depth - int(self.root["depth"])
        growth = TreeGrower([replace(self.settings, max_depth=n_levels)], self.bands)
        tables = {}
        while level := growth.level:
            for band, tally in enumerate(sample.tallies(level)):
                tables[band] = level.complete(band, tally, tables.get(band))
            found = reduce(better_splits, map(level.search, tables, tables.values()))
            sample = sample.descend(growth.split(found))
        nodes = growth.nodes()
        nodes["tree"] = self.root["tree"]
        nodes["node_id"] += (self.root["node_id"] - 1) << nodes["depth"]
        nodes["depth"] += self.root["depth"]
        return nodes


def should_grow_locally(settings: Sequence[BoostSettings], depth: int) -> bool:
    """Say whether to hand over at this depth. A limit on splits ties a tree's nodes together."""
    n_left = max(one.max_depth for one in settings) - depth
    unlimited = all(math.isinf(one.max_splits) for one in settings)
    return unlimited and depth >= MIN_SHARED_LEVELS and n_left >= MIN_SUBTREE_LEVELS


def subtrees_fit_in_tasks(samples: RDD[Samples], n_rows: int) -> bool:
    """Say whether no node has more than ``MAX_SUBTREE_ROWS`` of the table's rows."""

    def sizes(by_team: Samples) -> Iterator[tuple]:
        for team, sample in by_team.items():
            counts = np.bincount(sample.slots).tolist()
            yield from (((team, slot), count) for slot, count in enumerate(counts))

    if n_rows <= MAX_SUBTREE_ROWS:
        return True
    return (
        max(samples.flatMap(sizes).reduceByKeyLocally(add).values()) <= MAX_SUBTREE_ROWS
    )


def grow_subtrees(
    samples: RDD[Samples], due: Mapping[tuple[int, int], SubtreeSpec]
) -> list[np.ndarray]:
    """Grow the subtrees, which are keyed by team and slot, and return the nodes of each."""
    by_weight = sorted(due, key=lambda place: -due[place].root["cover"])

    def deal(by_team: Samples) -> Iterator[tuple]:
        for rank, (team, slot) in enumerate(by_weight):
            sample, bands = by_team[team], due[team, slot].bands
            own = np.flatnonzero(sample.slots == slot)
            features = np.concatenate([band.features for band in bands])
            yield rank, (
                sample.block.part(sample.rows[own], features),
                sample.derivatives[own],
            )

    def grow(entry: tuple) -> np.ndarray:
        rank, parts = entry
        return due[by_weight[rank]].grow(parts)

    n_tasks = min(len(due), samples.getNumPartitions())
    return samples.flatMap(deal).groupByKey(n_tasks).map(grow).collect()
