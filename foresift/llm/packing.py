"""Sequence packing of document pieces using shortest-pack-first (Krell et al., 2021).

The packing plan is computed from the length histogram, whose size depends on the sequence length
rather than the corpus size. The plan gives the number of sequences for each pattern of lengths.
Spark then ranks the pieces of each length and assigns them to the patterns' slots by rank.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresift.llm.texts import temp_column_name
from foresift.llm.tokenizing import TOKEN_ID_DTYPE
from foresift.operators.bounded import collect_bounded, local_table
from foresift.operators.columns import named
from foresift.session import materialize_as_parquet

MAX_SALT_BUCKETS = 1 << 17
MIN_ROWS_PER_SALT_BUCKET = 64

PackingPattern = tuple[int, ...]


class Slot(NamedTuple):
    """Placement of ``n_ranks`` same-length pieces, ``per_pack`` adjacent ones per consecutive sequence."""

    length: int
    first_rank: int
    n_ranks: int
    per_pack: int
    first_sequence: int
    first_offset: int

    def stretches(self, width: int) -> range:
        """Return the indices of the rank bins of size ``width`` that this slot overlaps."""
        return range(
            self.first_rank // width, (self.first_rank + self.n_ranks - 1) // width + 1
        )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Counter[PackingPattern]:
    """Return the pack count per pattern, adding lengths in descending order to the shortest pack.

    Packs with the same pattern are extended in bulk. Each length adds at most three patterns.
    """
    packs: list[tuple[int, PackingPattern, int]] = []

    def push_packs(used: int, pattern: PackingPattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (used, pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            used, pattern, count = heapq.heappop(packs)
            n_extended = min(count, remaining)
            push_packs(used + length, (*pattern, length), n_extended)
            push_packs(used, pattern, count - n_extended)
            remaining -= n_extended
        per_pack = capacity // length
        n_filled, n_leftover = divmod(remaining, per_pack)
        push_packs(per_pack * length, per_pack * (length,), n_filled)
        push_packs(n_leftover * length, n_leftover * (length,), 1)

    patterns = Counter()
    for _, pattern, count in packs:
        patterns[pattern] += count
    return patterns


def _assign_slots(patterns: Mapping[PackingPattern, int]) -> Iterator[Slot]:
    """Assign a rank range and a sequence range to each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, per_pack in Counter(pattern).items():
            yield Slot(
                length,
                next_rank[length],
                count * per_pack,
                per_pack,
                first_sequence,
                offset,
            )
            next_rank[length] += count * per_pack
            offset += length * per_pack
        first_sequence += count


def _with_ranks(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each ``length``, salting frequent lengths to avoid skew."""
    rows_per_bucket = max(
        sum(histogram.values()) / MAX_SALT_BUCKETS, MIN_ROWS_PER_SALT_BUCKET
    )
    bucket_counts = [
        (length, math.ceil(count / rows_per_bucket))
        for length, count in histogram.items()
    ]
    bucket_count_table = local_table(
        rows.sparkSession, bucket_counts, "length bigint, n_lanes bigint"
    )
    salted = rows.join(F.broadcast(bucket_count_table), "length").withColumn(
        "lane", F.pmod("draw", "n_lanes")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    # Small enough to broadcast: at most MAX_SALT_BUCKETS rows, plus one per length.
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("first"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    ranked = salted.join(F.broadcast(offsets), ["length", "lane"])
    return ranked.withColumn("rank", F.col("first") + rank_in_bucket)


def _beside_slots(
    ranked: DataFrame, slots: list[Slot], histogram: Mapping[int, int]
) -> DataFrame:
    """Join each piece to the candidate slots in its ``rank`` bin, fewer than two on average.

    The ranks of each length are split into as many equal-width bins as that length has slots.
    """
    spark = ranked.sparkSession
    n_slots = Counter(slot.length for slot in slots)
    widths = {
        length: math.ceil(histogram[length] / n_slots[length]) for length in n_slots
    }
    slot_rows = [
        (*slot, rank_bin)
        for slot in slots
        for rank_bin in slot.stretches(widths[slot.length])
    ]
    # The plan has at most three patterns per length, so the capacity bounds both broadcast tables.
    schema = ", ".join(f"{name} bigint" for name in (*Slot._fields, "stretch"))
    width_table = local_table(
        spark, list(widths.items()), "length bigint, width bigint"
    )
    return (
        ranked.join(F.broadcast(width_table), "length")
        .withColumn("stretch", F.expr("rank div width"))
        .join(F.broadcast(local_table(spark, slot_rows, schema)), ["length", "stretch"])
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, length: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Every row, including duplicates, is placed exactly once, and empty input produces no sequences.
    A length that is null or not between 1 and ``capacity`` raises an error. Pieces of equal length
    are interchangeable, so their placement may differ between runs. Other columns are shuffled once
    and preserved, unless an output column of the same name replaces them.
    """
    # Materializing fixes each row's hash, so a retried task assigns the same ranks.
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    rows = pieces.select(named(length).cast("bigint"), row_hash, F.struct("*"))
    rows = materialize_as_parquet(rows.toDF("length", "draw", "piece"))
    histogram = dict(
        collect_bounded(rows.groupBy("length").count(), capacity, "lengths")
    )
    if not all(size and 0 < size <= capacity for size in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")

    slots = list(_assign_slots(plan_patterns(histogram, capacity)))
    candidates = _beside_slots(_with_ranks(rows, histogram), slots, histogram)
    placement = {
        "sequence_id": F.expr("first_sequence + turn div per_pack"),
        "offset": F.expr("first_offset + turn % per_pack * length"),
    }
    placement_col = temp_column_name()
    return (
        candidates.withColumn("turn", F.col("rank") - F.col("first_rank"))
        .filter("turn >= 0 and turn < n_ranks")
        .select(
            "piece.*",
            F.struct(*(placement[name].alias(name) for name in placement)).alias(
                placement_col
            ),
        )
        .withColumns({name: F.col(placement_col)[name] for name in placement})
        .drop(placement_col)
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``.

    ``n_tokens`` counts the non-padding tokens, and ``pieces`` records their source. A sequence is
    padded to ``capacity`` unless its length is a power of two, which accelerators accept unpadded.
    """
    piece = F.struct("offset", "length", named(key), "start", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_hex = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little").hex())
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, F.unhex(F.repeat(pad_hex, n_padding.cast("int")))).alias(
            "ids"
        ),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
