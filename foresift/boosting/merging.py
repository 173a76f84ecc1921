"""Merge partial histograms, cache them for the next tree level, and search them for splits.

Each histogram covers one model group and one feature band, and is keyed by their indices.
Histograms are merged in reducers, so only splits reach the driver. While the combined size of all
partial histograms is known to be small, they are collected instead to avoid a shuffle. The sums
are integers, so the trees are identical wherever the merge runs.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel

from foresift.boosting.growth import TreeLevel
from foresift.boosting.histograms import Tally

FAN_IN = 64
MAX_COLLECTED_CELLS = 1 << 19

HistogramKey = tuple[int, int]
Levels = Mapping[int, TreeLevel]
HistogramEntry = tuple[HistogramKey, np.ndarray]


def _complete_histograms(
    levels: Levels, above: Mapping, entries: Iterable[tuple]
) -> Iterator[HistogramEntry]:
    """Convert tallies to full histograms. Parents must be in ``above`` or earlier in ``entries``."""
    above = dict(above)
    for (group, band), value in entries:
        if isinstance(value, Tally):
            yield (group, band), levels[group].complete(
                band, value, above.pop((group, band), None)
            )
        else:
            above[group, band] = value


def _search(levels: Levels, entry: HistogramEntry) -> HistogramEntry:
    (group, band), histogram = entry
    return (group, band), levels[group].search(band, histogram)


def _add_salt(n_groups: int, task: int, pieces: Iterable[tuple]) -> Iterator[tuple]:
    return (((key, task % n_groups), histogram) for key, histogram in pieces)


def _remove_salt(entry: tuple) -> tuple[HistogramKey, Tally]:
    return entry[0][0], entry[1]


class HistogramMerger:
    """Merges histograms and finds splits for one boosting round, level by level from the root.

    The limit on cells collected to the driver is shared among ``n_concurrent`` concurrent mergers.
    """

    def __init__(self, n_tasks: int, n_histograms: int, n_concurrent: int = 1) -> None:
        self._n_tasks = n_tasks
        self._n_pieces = n_histograms
        self._max_collected = MAX_COLLECTED_CELLS // n_concurrent
        self._collected: dict[HistogramKey, np.ndarray] = {}
        self._distributed: RDD[HistogramEntry] | None = None

    def splits(
        self, partials: RDD[tuple[HistogramKey, Tally]], levels: Levels
    ) -> dict[HistogramKey, np.ndarray]:
        """Return the best split for each node of the current level, keyed by model group and band."""
        complete = partial(_complete_histograms, levels, self._collected)
        search = partial(_search, levels)
        n_cells = self._n_tasks * sum(level.n_cells for level in levels.values())
        if n_cells <= self._max_collected and not self._distributed:
            self._collected = dict(complete(partials.reduceByKeyLocally(add).items()))
            return dict(map(search, self._collected.items()))

        entries = self._added_up(partials)
        if self._distributed:
            # The RDDs share a partitioner, so union chains matching partitions without a shuffle.
            entries = self._distributed.union(entries)
        histograms = entries.mapPartitions(complete, preservesPartitioning=True)
        if not all(level.is_last for level in levels.values()):
            histograms.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        best_splits = histograms.map(search).collectAsMap()
        self.close()
        self._distributed = histograms
        return best_splits

    def close(self) -> None:
        """Release the cached histograms of the most recent level."""
        if self._distributed:
            self._distributed.unpersist()
        self._collected, self._distributed = {}, None

    def _added_up(
        self, partials: RDD[tuple[HistogramKey, Tally]]
    ) -> RDD[tuple[HistogramKey, Tally]]:
        """Tree-reduce by key. Every task emits every key, so salting caps fan-in near ``FAN_IN``."""
        n_groups = self._n_tasks
        while (n_groups := math.ceil(n_groups / FAN_IN)) > 1:
            salted = partials.mapPartitionsWithIndex(partial(_add_salt, n_groups))
            n_reducers = min(n_groups * self._n_pieces, self._n_tasks)
            partials = salted.reduceByKey(add, n_reducers).map(_remove_salt)
        return partials.reduceByKey(add, min(self._n_pieces, self._n_tasks))
