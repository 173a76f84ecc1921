"""T-occurrence search: find the sets on at least T of a query's posting lists (Li, Lu and Lu, 2008).

*MergeSkip* merges the lists with a heap, skipping sets that can no longer reach the threshold.
*DivideSkip* runs MergeSkip on the short lists only, then probes the long lists for each candidate.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from foresift.llm.texts import sizes_to_offsets, offsets_to_group_ids

# Cost of a probe relative to merging. Determines how many posting lists are treated as long.
PROBE_COST = 0.0085

SimilarPair = tuple[int, int, int]


def merge_skip(
    postings: Sequence[int],
    ranges: Iterable[tuple[int, int]],
    threshold: int,
    mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, count)`` for each set that occurs on at least ``threshold`` posting lists.

    Each range is the start and end offset of a sorted list within ``postings``. Only sets whose
    byte in ``mask`` is 1 are considered, and the caller may clear bytes between results.
    """
    heap = [(postings[start], start, end) for start, end in ranges if start < end]
    heapify(heap)
    while len(heap) >= threshold and (target := mask.find(1, heap[0][0])) >= 0:
        at_target, popped = heap[0][0] == target, []
        while heap and heap[0][0] < target + at_target:
            popped.append(heappop(heap))
        if at_target and len(popped) >= threshold:
            yield target, len(popped)
            if (target := mask.find(1, target + 1)) < 0:
                return
        elif at_target:
            # With threshold - 1 lists popped, no set before the new heap top can reach the threshold.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            if (position := bisect_left(postings, target, position, end)) < end:
                heappush(heap, (postings[position], position, end))


class InvertedIndex:
    """Maps each element to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        _, self._lists, lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._bounds = offsets
        self._starts = sizes_to_offsets(lengths)
        self._n_sets = len(offsets) - 1
        keys = self._lists * self._n_sets + offsets_to_group_ids(offsets)
        order = keys.argsort()
        self._keys = keys.take(order)
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._entries = (self._keys % self._n_sets).tolist()

    def search(
        self, query_id: int, threshold: int, mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for earlier sets in ``mask`` with overlap >= ``threshold``."""
        query_slice = slice(self._bounds[query_id], self._bounds[query_id + 1])
        list_ids = self._lists[query_slice]
        ends = self._places[query_slice]
        starts = self._starts.take(list_ids)
        lengths = ends - starts
        if np.count_nonzero(lengths) < threshold:
            return
        n_long = min(
            int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        long_lists, short_lists = np.split(np.argsort(-lengths), [n_long])
        short_ranges = zip(
            starts.take(short_lists).tolist(), ends.take(short_lists).tolist()
        )
        base_keys = np.sort(list_ids.take(long_lists)) * self._n_sets
        for set_id, overlap in merge_skip(
            self._entries, short_ranges, threshold - n_long, mask
        ):
            # The query is on each of its own posting lists, so no probe goes out of bounds.
            probes = base_keys + set_id
            overlap += np.count_nonzero(
                self._keys.take(self._keys.searchsorted(probes)) == probes
            )
            if overlap >= threshold:
                yield set_id, overlap


def find_similar_sets(
    elements: np.ndarray,
    offsets: np.ndarray,
    percent: int,
    components: np.ndarray | None = None,
) -> Iterator[SimilarPair]:
    """Yield pairs of non-empty sets with Jaccard similarity >= ``percent``, and their overlap.

    If ``components`` gives each set's known connected component, only edges that merge two
    components are searched for. A cluster of near-duplicates then costs one search per set rather
    than one per pair.
    """
    index = InvertedIndex(elements, offsets)
    sizes = np.diff(offsets)
    labels = np.arange(len(sizes)) if components is None else components.copy()
    for query_id, size in enumerate(sizes):
        earlier_sizes = sizes[:query_id]
        size_filter = 100 * np.minimum(earlier_sizes, size) >= percent * np.maximum(
            earlier_sizes, size
        )
        mask = bytearray(size_filter & (labels[:query_id] != labels[query_id]))
        if 1 not in mask:
            continue
        is_candidate = np.frombuffer(mask, bool)
        min_overlaps = -(-percent * (earlier_sizes + size) // (100 + percent))
        for set_id, overlap in index.search(
            query_id, int(min_overlaps[is_candidate].min()), mask
        ):
            if overlap < min_overlaps[set_id]:
                continue
            yield set_id, query_id, overlap
            if components is not None:
                in_component = labels == labels[set_id]
                labels[in_component], is_candidate[in_component[:query_id]] = (
                    labels[query_id],
                    False,
                )
