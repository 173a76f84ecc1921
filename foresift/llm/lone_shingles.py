"""Count singleton shingles (those unique to one set) to prune sets before pairwise comparison.

Only shingles in a fixed fraction of the hash range are sampled, and their hashes are truncated to
32 bits. Both approximations can only undercount, so a set that has a match is never pruned.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from foresift.llm.shingles import ShingleSets
from foresift.llm.texts import Texts, find_run_bounds, to_utf8_bytes
from foresift.session import get_shuffle_partitions

POSTINGS_PER_BUCKET = 1 << 21
BATCHES_PER_STEP = 16
SHARED_OWNER = 0
POSTING_FIELDS = "bucket bigint, codes array<int>, holders array<bigint>"
COUNT_FIELDS = "bucket bigint, holders array<bigint>, counts array<int>"


def _deduplicate_postings(
    codes: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one posting per code, in input order. Codes with multiple owners get ``SHARED_OWNER``."""
    order = codes.argsort()
    run_starts = find_run_bounds(codes.take(order))[:-1]
    sorted_owners = holders.take(order)
    is_shared = np.minimum.reduceat(sorted_owners, run_starts) != np.maximum.reduceat(
        sorted_owners, run_starts
    )
    unique_indices = order.take(run_starts)
    owners = holders.copy()
    owners[unique_indices[is_shared]] = SHARED_OWNER
    unique_indices.sort()
    return codes.take(unique_indices), owners.take(unique_indices)


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the values into list columns with one row per bucket, preserving their order."""
    order = buckets.argsort(kind="stable")
    bounds = find_run_bounds(buckets.take(order))
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, columns[name].take(order))
        for name in columns
    }
    return pa.record_batch(
        {"bucket": buckets.take(order.take(bounds[:-1])), **list_columns}
    )


def _entries(
    cells: Sequence[pa.RecordBatch], name: str, *accumulated: np.ndarray
) -> np.ndarray:
    return np.concatenate([*accumulated, *(batch[name].flatten() for batch in cells)])


def _sum_counts_by_signature(cells: pa.Table) -> pa.Table:
    holders, counts = (
        _entries(cells.to_batches(), name) for name in ("holders", "counts")
    )
    signatures, group_ids = np.unique(holders, return_inverse=True)
    return pa.table(
        {"signature": signatures, "n_lone": np.bincount(group_ids, counts).astype(int)}
    )


def count_singleton_shingles(
    docs: DataFrame, shingle_words: int, share: float, n_shingles: int
) -> DataFrame:
    """Return ``n_lone``, a lower bound on the singleton shingle count, per set ``signature``.

    Shingle sets are built from the ``text`` column. ``n_shingles``, the total size of all sets,
    determines the number of buckets. Postings are shuffled by shingle, and then at most as many
    partial counts are shuffled by set. Each batch emits a shingle only once, however many of its
    texts contain it.
    """
    n_buckets = 1 + int(n_shingles * share) // POSTINGS_PER_BUCKET
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def sample_postings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        hashes, holders = ShingleSets.of(texts, shingle_words).postings()
        sampled_indices = np.flatnonzero(hashes <= max_hash)
        return hashes.take(sampled_indices), holders.take(sampled_indices)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(*map(sample_postings, Texts.of(batch["text"]).chunks()))
            hashes, holders = _deduplicate_postings(*map(np.concatenate, parts))
            # Each set's postings stay contiguous so that its repeated signature compresses well.
            buckets = (hashes >> 32).astype(np.int64) % n_buckets
            yield _pack_by_bucket(
                buckets, codes=hashes.astype(np.int32), holders=holders
            )

    def count_singletons(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.empty(0, np.int32)
        holders = np.empty(0, np.int64)
        while batches := list(islice(cells, BATCHES_PER_STEP)):
            postings = _entries(batches, "codes", codes), _entries(
                batches, "holders", holders
            )
            codes, holders = _deduplicate_postings(*postings)
        holders, counts = np.unique(
            holders[holders != SHARED_OWNER], return_counts=True
        )
        yield _pack_by_bucket(
            holders % n_buckets, holders=holders, counts=counts.astype(np.int32)
        )

    def group_by_bucket(cells: DataFrame) -> GroupedData:
        return cells.repartition(
            get_shuffle_partitions(docs.sparkSession), "bucket"
        ).groupBy("bucket")

    postings = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        emit_postings, POSTING_FIELDS
    )
    counts = group_by_bucket(postings).applyInArrow(count_singletons, COUNT_FIELDS)
    return group_by_bucket(counts).applyInArrow(
        _sum_counts_by_signature, "signature bigint, n_lone bigint"
    )
