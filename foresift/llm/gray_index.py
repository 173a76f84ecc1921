"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order index (Tang et al., 2015).

When sorted by Gray rank, neighbouring fingerprints share long bit patterns. Each index node stores
bitmasks of the ``ones`` and ``zeros`` common to all fingerprints in its subtree. A child fixes at
least its parent's bits, so the number of differing bits between two nodes never decreases with
depth, and a node pair is pruned along with its subtrees once it exceeds the maximum distance.

Fingerprints within distance d match on at least one of any d + 1 blocks of bits. One index is built
per block, with that block rotated to the front, and pairs that differ in it are pruned immediately.
A node is therefore only compared with nodes that have the same block value. Within such a group the
cost is superlinear, which at distance 3 starts to matter at about a billion distinct fingerprints.

The lowest levels form pages of bounded size that are searched within a task. The upper levels are
DataFrames searched with joins, so a large cluster of similar fingerprints is distributed across as
many tasks as needed.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.llm.texts import Batches, find_run_bounds
from foresift.operators.components import union_components
from foresift.operators.pairs import add_column_suffix
from foresift.operators.ranking import with_row_number
from foresift.session import materialize_as_parquet, get_shuffle_partitions

PAGE_SIZE = 4_096
PAGE_FAN_OUT = 2
TABLE_FAN_OUT = 64
PAIRS_PER_STEP = 1 << 15
PAGE_SCHEMA = (
    "page bigint, turn int, rank bigint, ones bigint, zeros bigint, bits array<bigint>"
)

IndexLevel = tuple[np.ndarray, np.ndarray]


def _rotate_left(column: str, shift: str) -> Column:
    return F.expr(
        f"shiftleft({column}, {shift}) | shiftrightunsigned({column}, 64 - ({shift}))"
    )


def _build_pages(
    fingerprints: DataFrame, rotations: range, page_size: int
) -> DataFrame:
    """Sort each rotation by Gray rank and split it into pages with their common-bit masks."""
    entries = fingerprints.withColumn("turn", F.explode(F.lit(list(rotations))))
    entries = entries.select("turn", _rotate_left("fingerprint", "turn").alias("bits"))
    entries = entries.withColumn("rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )

    def split_into_pages(batches: Batches) -> Batches:
        page_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            rotation, bits, rank = (column.to_numpy() for column in batch.columns)
            bounds = find_run_bounds(rotation, range(0, len(rotation), page_size))
            starts = bounds[:-1]
            yield pa.record_batch(
                {
                    "page": [next(page_ids) for _ in starts],
                    "turn": rotation[starts],
                    "rank": rank[starts],
                    "ones": np.bitwise_and.reduceat(bits, starts),
                    "zeros": np.bitwise_and.reduceat(~bits, starts),
                    "bits": pa.ListArray.from_arrays(bounds, bits),
                }
            )

    sorted_df = entries.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )
    return materialize_as_parquet(sorted_df.mapInArrow(split_into_pages, PAGE_SCHEMA))


def _candidate_page_pairs(
    pages: DataFrame, max_distance: int, block_bits: int
) -> DataFrame:
    """Traverse the upper index levels and return the page pairs that may contain a match."""
    numbered = with_row_number(pages.drop("bits"), ["rank"], ["turn"], "place")
    leaves = materialize_as_parquet(numbered.withColumn("place", F.col("place") - 1))
    max_index, span = leaves.agg(F.max("place")).first()[0] or 0, 1
    while span * TABLE_FAN_OUT <= max_index:
        span *= TABLE_FAN_OUT

    diff_bits = F.expr("ones_a & zeros_b | zeros_a & ones_b")
    same_block = F.shiftrightunsigned(diff_bits, 64 - block_bits) == 0
    is_candidate = same_block & (F.bit_count(diff_bits) <= max_distance)
    root = F.struct("turn", "place")
    pairs = leaves.filter(F.col("place") == 0).select(
        root.alias("node_a"), root.alias("node_b")
    )
    while span:
        node, parent = (
            F.struct("turn", F.expr(f"place div {pages_per_node}").alias("place"))
            for pages_per_node in (span, span * TABLE_FAN_OUT)
        )
        level = leaves.groupBy(parent.alias("parent"), node.alias("node")).agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.min("page").alias("page"),
        )
        pairs = (
            pairs.select(
                F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b")
            )
            .join(add_column_suffix(level, "a"), "parent_a")
            .join(add_column_suffix(level, "b"), "parent_b")
            .filter((F.col("node_a") <= F.col("node_b")) & is_candidate)
        )
        span //= TABLE_FAN_OUT
    return pairs.select("page_a", "page_b")


def _build_levels(bits: np.ndarray, height: int) -> list[IndexLevel]:
    """Build ``height`` levels of common ones and zeros masks above a page's fingerprints."""
    levels = [(bits, ~bits)]
    for _ in range(height):
        starts = np.arange(0, len(levels[-1][0]), PAGE_FAN_OUT)
        levels.append(
            tuple(np.bitwise_and.reduceat(masks, starts) for masks in levels[-1])
        )
    return levels


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, block_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs from two pages that are within ``max_distance``.

    Only pairs that match on the leading ``block_bits`` bits are returned. The traversal is
    depth-first and uses batches of bounded size, regardless of the total number of pairs.
    """
    height = next(n for n in count() if PAGE_FAN_OUT**n >= max(len(left), len(right)))
    left_levels = _build_levels(left, height)
    right_levels = _build_levels(right, height)
    child_a, child_b = np.divmod(np.arange(PAGE_FAN_OUT**2), PAGE_FAN_OUT)
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        (ones_a, zeros_a), (ones_b, zeros_b) = left_levels[level], right_levels[level]
        is_valid = (
            (a < len(ones_a)) & (b < len(ones_b)) & ((a <= b) | (left is not right))
        )
        a, b = a[is_valid], b[is_valid]
        diff = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
        is_near = (np.bitwise_count(diff) <= max_distance) & (
            diff >> (64 - block_bits) == 0
        )
        a, b = a[is_near], b[is_near]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), PAIRS_PER_STEP):
            chunk = slice(start, start + PAIRS_PER_STEP), None
            children = (
                a[chunk] * PAGE_FAN_OUT + child_a,
                b[chunk] * PAGE_FAN_OUT + child_b,
            )
            stack.append((level - 1, *map(np.ravel, children)))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the connected components of near, distinct fingerprints.

    The matches between two pages are reduced to star graphs, so a large cluster never emits all
    of its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")
    block_bits = 64 // (max_distance + 1)

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            for rotation, page_a, page_b in zip(*batch.columns):
                left = page_a.values.to_numpy().view(np.uint64)
                right = (
                    page_b.values.to_numpy().view(np.uint64)
                    if page_b.is_valid
                    else left
                )
                nodes = (left if right is left else np.concatenate([left, right])).view(
                    np.int64
                )
                roots = indices = np.arange(len(nodes))
                for a, b in find_near_pairs(left, right, max_distance, block_bits):
                    roots = union_components(
                        roots, np.stack([a, b + len(nodes) - len(right)])
                    )
                is_child = roots != indices
                shifts = pa.repeat(rotation, is_child.sum())
                yield pa.record_batch(
                    {"turn": shifts, "a": nodes[is_child], "b": nodes[roots[is_child]]}
                )

    rotations = range(0, block_bits * (max_distance + 1), block_bits)
    pages = _build_pages(fingerprints.select("fingerprint"), rotations, page_size)
    right_bits = F.when(F.col("page_a") != F.col("page_b"), F.col("bits_b"))
    return (
        _candidate_page_pairs(pages, max_distance, block_bits)
        .join(add_column_suffix(pages, "a"), "page_a")
        .join(add_column_suffix(pages, "b"), "page_b")
        .repartition(get_shuffle_partitions(pages.sparkSession), "page_a", "page_b")
        .select("turn_a", "bits_a", right_bits.alias("bits_b"))
        .mapInArrow(find_edges, "turn int, a bigint, b bigint")
        .select(
            *(_rotate_left(endpoint, "64 - turn").alias(endpoint) for endpoint in "ab")
        )
    )
