"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

No executor holds a suffix array of the whole corpus. Instead, the corpus is sharded so that
identical windows (substrings of the minimum length) are always co-located:

1. A window's *anchor* is its minimizer, the smallest hash of its n-grams, so identical windows have
   the same anchor. Consecutive windows usually share an anchor and are grouped into one *segment*.
2. Anchors are counted, without shuffling any text, to prune segments whose anchor is unique.
3. The remaining segments are fetched and shuffled by anchor, and each shard's suffixes are sorted.

Skewed anchors are salted across several shards. One copy of each distinct window from a salted
anchor goes from each shard into another pass, where longer n-grams separate more windows. Hashes
are used only for partitioning: bytes are removed only after comparison, so the result is exact.
"""

from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from foresift.llm.suffix_array import group_equal_windows
from foresift.llm.texts import (
    Batches,
    Texts,
    sum_by_group,
    find_nonzero_runs,
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_bounds,
    hash_spans,
    use_small_arrow_batches,
    to_utf8_bytes,
)
from foresift.operators.columns import named
from foresift.operators.joins import join_skewed
from foresift.session import materialize_as_parquet, get_shuffle_partitions

BLOCK_BYTES = 1 << 17
SHARD_BYTES = 1 << 17
WINDOWS_PER_STEP = 1 << 18
MAX_ANCHOR_SEGMENTS = 512
# Texts are stored and shuffled in compressed blocks. ``home`` is a text's source document block and
# ``origin`` is its byte offset in that block. Each block also lists the segments of its texts.
BLOCK_FIELDS = """
    data binary, offsets array<bigint>,
    segments array<struct<anchor bigint, start int, n_windows int>>"""
EXCERPT_FIELDS = "home bigint, origin bigint, text binary"
CLEANED_FIELDS = (
    "n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
)


def _range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return deltas.cumsum(dtype=np.int32)[:-1] > 0


def _window_start_mask(texts: Texts, length: int) -> np.ndarray:
    starts = texts.offsets[:-1]
    return _range_mask(
        len(texts.data), starts, np.maximum(texts.offsets[1:] - length + 1, starts)
    )


def _slice_excerpts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _compute_anchors(
    data: np.ndarray, length: int, ngram_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the indices of windows whose last n-gram is their anchor."""
    ngram_hashes = hash_spans(
        data, slice(len(data) + 1 - ngram_size), slice(ngram_size, None), seed
    )
    anchors, covered = ngram_hashes, 1
    while step := min(covered, length - ngram_size + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    return anchors.view(np.int64), np.flatnonzero(
        anchors == ngram_hashes[length - ngram_size :]
    )


def _segment_bounds(
    run_bounds: np.ndarray, anchor_hits: np.ndarray, max_windows: int
) -> np.ndarray:
    """Split runs of windows that share an anchor into segments.

    A run can contain identical windows, or more than ``max_windows`` windows, only if its anchor
    occurs again within it. Such a run is split there, so its anchor is not pruned as unique.
    """
    next_hits = np.append(anchor_hits, run_bounds[-1])[
        np.searchsorted(anchor_hits, run_bounds[:-1], "right")
    ]
    runs_to_split = np.flatnonzero(next_hits < run_bounds[1:])
    split_points = (
        np.arange(next_hits[run], run_bounds[run + 1], max_windows)
        for run in runs_to_split
    )
    return np.sort(np.concatenate([run_bounds, *split_points]))


def _build_segments(texts: Texts, length: int, ngram_size: int, seed: int) -> pa.Array:
    is_start = _window_start_mask(texts, length)
    segment_chunks = [np.empty((3, 0), np.int64)]
    mask_bounds = find_run_bounds(is_start, texts.offsets)
    for offset in range(0, len(texts.data) - length + 1, WINDOWS_PER_STEP):
        data = texts.data[offset : offset + WINDOWS_PER_STEP + length - 1]
        anchors, anchor_hits = _compute_anchors(data, length, ngram_size, seed)
        run_bounds = find_run_bounds(
            anchors, (mask_bounds - offset).clip(0, len(anchors))
        )
        bounds = _segment_bounds(run_bounds, anchor_hits, length - ngram_size + 1)
        segments = np.stack(
            [anchors[bounds[:-1]], offset + bounds[:-1], np.diff(bounds)]
        )
        segment_chunks.append(segments[:, is_start[segments[1]]])
    anchors, starts, sizes = np.concatenate(segment_chunks, axis=1)
    columns = [anchors, starts.astype(np.int32), sizes.astype(np.int32)]
    return pa.StructArray.from_arrays(columns, ["anchor", "start", "n_windows"])


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_blocks(
    rows: DataFrame, length: int, ngram_size: int, seed: int
) -> DataFrame:
    """Materialize ``text`` as numbered blocks with their segments. Other columns become arrays."""
    passthrough_fields = [field for field in rows.schema if field.name != "text"]

    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            row_offset = 0
            for texts in Texts.of(batch["text"]).chunks(BLOCK_BYTES):
                block_rows, row_offset = batch.slice(
                    row_offset, len(texts)
                ), row_offset + len(texts)
                yield pa.record_batch(
                    {
                        "data": [pa.compress(texts.data, "zstd", asbytes=True)],
                        "offsets": [texts.offsets],
                        "segments": _to_single_row_list(
                            _build_segments(texts, length, ngram_size, seed)
                        ),
                        **{
                            field.name: _to_single_row_list(block_rows[field.name])
                            for field in passthrough_fields
                        },
                    }
                )

    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in passthrough_fields
    ]
    packed = rows.mapInArrow(
        pack_blocks, StructType([*StructType.fromDDL(BLOCK_FIELDS), *array_fields])
    )
    return materialize_as_parquet(
        packed.withColumn("block", F.monotonically_increasing_id())
    )


def _unpack_block(block: pa.StructScalar) -> Texts:
    offsets = block["offsets"].values.to_numpy()
    data = pa.decompress(block["data"].as_buffer(), offsets[-1], "zstd", asbytes=True)
    return Texts(np.frombuffer(data, np.uint8), offsets)


def _fetch_segments(length: int, batches: Batches) -> Batches:
    """Extract the segments listed in each block's ``wanted`` column."""
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        texts = _unpack_block(block)
        requests = block["wanted"].values
        starts = requests.field("start").to_numpy().astype(np.int64)
        ends = starts + requests.field("n_windows").to_numpy() + length - 1
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        shifts = (
            block["origin"].values.to_numpy()[text_indices]
            - texts.offsets[text_indices]
        )
        yield pa.record_batch(
            {
                "home": block["home"].values.take(text_indices),
                "origin": starts + shifts,
                "text": _slice_excerpts(texts.data, starts, ends),
                "shard": requests.field("shard"),
                "salted": requests.field("salted"),
            }
        )


def _merge_windows(
    texts: Texts, window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive windows into ranges; return stacked starts and ends, and per-text offsets."""
    is_start = np.zeros(len(texts.data), bool)
    is_start[window_starts] = True
    starts, stops = find_nonzero_runs(is_start, texts.offsets)
    return np.stack([starts, stops + length - 1]), np.searchsorted(
        starts, texts.offsets
    )


def _find_repeated_ranges(length: int, shard: pa.Table) -> pa.Table:
    """Return a shard's repeated ranges (non-null ``end``) and its excerpts for the next pass.

    Identical segments are deduplicated before sorting and weighted by their occurrence count.
    """
    texts, codes = Texts.of(shard["text"].combine_chunks()).distinct()
    starts, group_offsets = group_equal_windows(
        texts.data, _window_start_mask(texts, length), length
    )
    n_copies = sum_by_group(
        np.bincount(codes).repeat(texts.sizes).take(starts), group_offsets
    )
    source_blocks = shard["home"].to_numpy()
    shifts = shard["origin"].to_numpy() - texts.offsets[codes]

    ranges, offsets_by_text = _merge_windows(
        texts, starts[(n_copies > 1).repeat(np.diff(group_offsets))], length
    )
    offsets_by_row = sizes_to_offsets(np.diff(offsets_by_text)[codes])
    rows = offsets_to_group_ids(offsets_by_row)
    range_indices = (
        offsets_by_text[codes[rows]] + np.arange(len(rows)) - offsets_by_row[rows]
    )
    source_starts, source_ends = ranges[:, range_indices] + shifts[rows]
    repeated = pa.table(
        {"home": source_blocks[rows], "origin": source_starts, "end": source_ends}
    )

    ranges, offsets_by_text = _merge_windows(
        texts, np.minimum.reduceat(starts, group_offsets[:-1]), length
    )
    rows = np.unique(codes, return_index=True)[1][offsets_to_group_ids(offsets_by_text)]
    is_salted = shard["salted"].to_numpy()[rows]
    ranges = ranges[:, is_salted]
    rows = rows[is_salted]
    source_starts = ranges[0] + shifts[rows]
    excerpts = _slice_excerpts(texts.data, *ranges)
    unresolved = pa.table(
        {"home": source_blocks[rows], "origin": source_starts, "text": excerpts}
    )
    return pa.concat_tables([unresolved, repeated], promote_options="default")


def _search(blocks: DataFrame, length: int, max_anchor_segments: int) -> DataFrame:
    """Shard segments by shared anchor and run ``_find_repeated_ranges`` on each shard."""
    segments = blocks.select("block", F.inline("segments"))
    shared_anchors = materialize_as_parquet(
        segments.groupBy("anchor").count().filter(F.col("count") > 1)
    )
    n_shards = (
        1 + (shared_anchors.agg(F.sum("count")).first()[0] or 0) * length // SHARD_BYTES
    )
    n_salts = F.ceil(F.col("count") / max_anchor_segments)
    salt = F.pmod(F.xxhash64("block", "start"), n_salts)
    shard = F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards)).alias("shard")
    request = F.struct("start", "n_windows", shard, (n_salts > 1).alias("salted"))
    requests_by_block = (
        join_skewed(segments, shared_anchors, ["anchor"], "count")
        .groupBy("block")
        .agg(F.collect_list(request).alias("wanted"))
    )
    return materialize_as_parquet(
        blocks.select("block", "data", "offsets", "home", "origin")
        .join(requests_by_block, "block")
        .mapInArrow(
            partial(_fetch_segments, length),
            f"{EXCERPT_FIELDS}, shard bigint, salted boolean",
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _find_repeated_ranges(length, table),
            f"{EXCERPT_FIELDS}, end bigint",
        )
    )


def _remove_repeated_ranges(batches: Batches) -> Batches:
    """Unpack blocks into documents, dropping the bytes in their ``repeated`` ranges."""
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        texts = _unpack_block(block)
        ranges = (column.to_numpy() for column in block["repeated"].values.flatten())
        is_removed = _range_mask(len(texts.data), *ranges)
        starts, ends = find_nonzero_runs(is_removed, texts.offsets)
        span_offsets = np.searchsorted(starts, texts.offsets)
        doc_starts = texts.offsets[offsets_to_group_ids(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        cleaned = Texts(
            texts.data[~is_removed],
            texts.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "key": block["key"].values,
                "n_bytes": texts.sizes,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": cleaned.to_arrow().cast(pa.binary()),
            }
        )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    key: str = "doc_id",
    text: str = "text",
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same document.
    Matches never cross document boundaries. Each output row has the ``key``, ``n_bytes``, the
    maximal removed ``spans`` as byte offsets, and the ``kept`` bytes, which may start or end in the
    middle of a character.

    A null text is treated as empty. Each row is a separate document, so keys may be null or
    duplicated, and duplicate rows match each other. Other columns are ignored.
    ``max_anchor_segments`` limits the segments one anchor sends to a shard and never affects the
    result. Empty input produces empty output. Even a very long text is loaded fully into memory,
    using about 15 times its size, but its comparison is distributed across shards.
    """
    if length < 1 or max_anchor_segments < 2:
        raise ValueError(
            "A passage needs a byte at least, and a shard two segments of an anchor."
        )
    use_small_arrow_batches(docs.sparkSession)
    ngram_sizes = chain([max(length // 4, 1), length - length // 25], repeat(length))
    rows = docs.select(named(key).alias("key"), to_utf8_bytes(text).alias("text"))
    corpus = _build_blocks(rows, length, next(ngram_sizes), seed=0)
    source_blocks = F.array_repeat("block", F.size("key"))
    blocks = corpus.withColumns({"home": source_blocks, "origin": F.col("offsets")})
    passes = [_search(blocks, length, max_anchor_segments)]
    while not (unresolved := passes[-1].filter(F.isnull("end")).drop("end")).isEmpty():
        blocks = _build_blocks(unresolved, length, next(ngram_sizes), seed=len(passes))
        passes.append(_search(blocks, length, max_anchor_segments))

    repeated = (
        reduce(DataFrame.union, passes)
        .filter(F.col("end").isNotNull())
        .groupBy(F.col("home").alias("block"))
        .agg(F.collect_list(F.struct("origin", "end")).alias("repeated"))
    )
    return (
        corpus.join(repeated, "block", "left")
        .select(
            "key",
            "data",
            "offsets",
            F.coalesce("repeated", F.array()).alias("repeated"),
        )
        .mapInArrow(
            _remove_repeated_ranges,
            StructType([rows.schema["key"], *StructType.fromDDL(CLEANED_FIELDS)]),
        )
        .withColumnRenamed("key", key)
    )
