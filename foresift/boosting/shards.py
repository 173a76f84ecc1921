"""The binned training table and the in-memory shards that tasks process.

Rows are binned once, regardless of how many models train on them. Training then makes thousands
of passes, so the rows are stored as an RDD of arrays to avoid query planning and row conversion
on each pass.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foresift.boosting.binning import Block, BinEdges, fit_bin_edges
from foresift.boosting.forest import Forest
from foresift.models.matrix import FEATURE_COLUMNS, FeatureMatrix
from foresift.session import materialize, ship_package

# Below the minimum, a task's histograms would be larger than its rows.
MIN_TASK_ROWS, MAX_TASK_ROWS = 1 << 12, 1 << 20
MAX_MARGINS_PER_SHARD = 1 << 21
# Shallow trees have small histograms, so their shards can be small enough to fit in the CPU cache.
SHARD_ROWS_PER_LEAF = 1 << 12
# Similar models train as a group. Groups are large because each adds driver overhead per level.
TEAM_MARGINS = 1 << 20
# Traverse finished trees in batches small enough for their arrays to fit in the CPU cache.
MARGINS_PER_TRAVERSAL = 1 << 16
# Fixed costs of a step and of populating a cache, in units of one row descending one tree level.
STEP_OVERHEAD, CACHE_PRICE = 1 << 13, 1 << 21
# Cached data is sent through a socket, so the caching cost recurs for every this many margins.
MARGINS_PER_COST_UNIT = 1 << 18
ROW_COLUMNS = ("label", "fold", "hash")

# Workers run garbage collection after every task. Scanning all imported modules would take several
# times as long as growing one level of a small tree, so freeze them to exclude them from the scan.
if TaskContext.get():
    gc.freeze()


def choose_task_count(n_rows: int, cores: int) -> int:
    """Choose enough partitions to fit in memory, and more if that uses otherwise idle cores."""
    useful_parallelism = min(math.ceil(n_rows / MIN_TASK_ROWS), cores)
    return max(math.ceil(n_rows / MAX_TASK_ROWS), useful_parallelism, 1)


def choose_rows_per_shard(n_fits: int, depth: int) -> int:
    """Size shards to hold up to ``MAX_MARGINS_PER_SHARD`` margins, or fewer for shallow trees."""
    return min(math.ceil(MAX_MARGINS_PER_SHARD / n_fits), SHARD_ROWS_PER_LEAF << depth)


@dataclass(frozen=True)
class Shard:
    """A batch of training rows stored as arrays. ``margins`` has shape (n_models, n_rows)."""

    block: Block
    labels: np.ndarray
    folds: np.ndarray
    hashes: np.ndarray
    margins: np.ndarray

    def with_trees(self, forest: Forest) -> "Shard":
        """Return a copy with the predictions of ``forest`` (one tree per model) added to margins."""
        trees = range(len(self.margins))
        batch_size = max(MARGINS_PER_TRAVERSAL // self.block.n_rows, 1)
        deltas = [
            forest.predict(trees[start : start + batch_size], self.block)
            for start in trees[::batch_size]
        ]
        return replace(self, margins=self.margins + np.concatenate(deltas))


@dataclass(frozen=True)
class TrainingTable:
    """Labelled rows stored as Arrow ``batches`` of ``ROW_COLUMNS`` and binned features."""

    batches: DataFrame
    n_tasks: int
    edges: BinEdges
    n_features: int
    class_sizes: list[Row]

    @classmethod
    def of(
        cls, matrix: FeatureMatrix, n_bins: int, cores: int | None = None
    ) -> "TrainingTable":
        """Bin and partition a matrix for ``cores`` (default: all). Rows need ``label`` and ``fold``."""
        ship_package(spark := matrix.rows.sparkSession)
        class_sizes = matrix.rows.groupBy("fold", "label").count().collect()
        cores = cores or spark.sparkContext.defaultParallelism
        n_tasks = choose_task_count(sum(n for _, _, n in class_sizes), cores)
        edges = fit_bin_edges(matrix, n_bins)

        def bin_and_serialize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = Block.of(*batch.select(FEATURE_COLUMNS).columns, edges)
                binned = pa.table(
                    {name: batch[name] for name in ROW_COLUMNS} | block.to_arrow()
                )
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), binned.schema
                ) as writer:
                    writer.write(binned)
                yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

        hashed_df = matrix.rows.withColumn("hash", F.xxhash64(matrix.key))
        serialized_df = hashed_df.repartition(n_tasks, matrix.key).mapInArrow(
            bin_and_serialize, "batch binary"
        )
        return cls(
            materialize(serialized_df), n_tasks, edges, matrix.n_features, class_sizes
        )

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(n for _, _, n in self.class_sizes)

    def shards(self, base_margins: Sequence[float], shard_rows: int) -> RDD[Shard]:
        """Combine each partition's batches into shards of about ``shard_rows`` rows."""
        initial_margins = np.array(base_margins)[:, None]

        def build_shard(batches: list[pa.RecordBatch]) -> Shard:
            combined = pa.concat_batches(batches)
            columns = (combined[name].to_numpy() for name in ROW_COLUMNS)
            block = Block.from_arrow(combined).for_many_passes()
            return Shard(block, *columns, initial_margins.repeat(len(combined), axis=1))

        def shard_partition(partition: Iterable[Row]) -> Iterator[Shard]:
            buffered = []
            for [batch] in partition:
                buffered.extend(pa.ipc.open_stream(batch))
                if sum(map(len, buffered)) >= shard_rows:
                    yield build_shard(buffered)
                    buffered = []
            if buffered:
                yield build_shard(buffered)

        return self.batches.rdd.mapPartitions(shard_partition)


class IterativeRDD:
    """An RDD that is updated step by step, with at least one pass over it between steps.

    Each pass recomputes the steps since the last cache. The RDD is cached again when that is
    cheaper than recomputing.
    """

    def __init__(self, rdd: RDD, task_margins: int) -> None:
        self._rdd = rdd
        self._step_cost = task_margins + STEP_OVERHEAD
        self._price = CACHE_PRICE * (1 + task_margins / MARGINS_PER_COST_UNIT)
        self._pending = self._spent = 0
        self._cached: list[RDD] = []

    def apply(self, step: Callable, n_levels: float = 1) -> None:
        """Map ``step`` over the RDD. Its cost is counted as descending ``n_levels`` tree levels."""
        self._release(keep=1)
        self._rdd = self._rdd.map(step)
        self._pending += n_levels * self._step_cost

    def read(self, n_passes: int = 1) -> RDD:
        """Return the current RDD for ``n_passes`` passes, when the total number is unknown."""
        self._spent += n_passes * self._pending
        return self.cached() if self._spent >= self._price else self._rdd

    def read_before(self, n_remaining: int) -> RDD:
        """Return the current RDD for a pass that is followed by at most ``n_remaining`` more."""
        return self.cached() if n_remaining * self._pending > self._price else self._rdd

    def cached(self) -> RDD:
        """Persist and return the current RDD. The next pass populates the cache."""
        if not self._rdd.is_cached:
            self._cached.append(self._rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._pending = self._spent = 0
        return self._rdd

    def close(self) -> None:
        """Unpersist all caches. The RDD can still be recomputed from its lineage."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
