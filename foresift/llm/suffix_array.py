"""Per-shard suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q bytes, and each holds a pointer to its bucket. A
bucket is refined by sorting its suffixes on the bucket pointers just past their known common
prefix. Pointers are updated immediately, so each refinement builds on all earlier ones.
"""

from collections import deque

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foresift.llm.texts import find_run_bounds

Q = 8
SUFFIXES_PER_STEP = 1 << 14


def _encode_qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the ``Q`` bytes at each position as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array. Suffixes sharing a ``depth``-byte prefix may be in any order."""
    qgrams = _encode_qgrams(data)
    suffix_array = qgrams.argsort()
    # Sentinel pointers past the end of the data make shorter suffixes sort first.
    pointers = -np.arange(len(data) + depth)
    prefix_lengths = np.full(len(data) + depth, Q, np.int32)
    queue = deque()

    def split_buckets(
        slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> None:
        bounds = find_run_bounds(keys)
        sizes = np.diff(bounds)
        pointers[suffixes] = bucket_starts = slots.take(bounds[:-1]).repeat(sizes)
        unsorted = np.flatnonzero(
            (sizes > 1).repeat(sizes) & (prefix_lengths.take(suffixes) < depth)
        )
        slots = slots.take(unsorted)
        bucket_starts = bucket_starts.take(unsorted)
        split_points = np.unique(
            np.searchsorted(slots, bucket_starts[::SUFFIXES_PER_STEP])
        )
        queue.extend(np.split(slots, split_points)[1:])

    split_buckets(np.arange(len(data)), suffix_array, qgrams.take(suffix_array))
    while queue:
        slots = queue.popleft()
        suffixes = suffix_array.take(slots)
        offsets = prefix_lengths.take(suffixes)
        shifted_suffixes = suffixes + offsets
        keys = (pointers.take(suffixes) << 32) + pointers.take(shifted_suffixes)
        sort_order = keys.argsort(kind="stable")
        prefix_lengths[suffixes] = offsets + prefix_lengths.take(shifted_suffixes)
        suffix_array[slots] = suffixes = suffixes.take(sort_order)
        split_buckets(slots, suffixes, keys.take(sort_order))
    return suffix_array


def group_equal_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the selected ``length``-byte windows; return their starts and equal-group bounds."""
    suffix_array = build_suffix_array(data, length)
    starts = suffix_array[is_start.take(suffix_array)]
    windows = sliding_window_view(data, length)
    # Adjacent sorted windows share a prefix, so comparing last bytes is the quickest prefilter.
    last_bytes = windows[:, -1].take(starts)
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    is_boundary = np.ones(len(starts) + 1, bool)
    for batch_start in range(0, len(candidates), SUFFIXES_PER_STEP):
        batch = candidates[batch_start : batch_start + SUFFIXES_PER_STEP]
        is_boundary[batch + 1] = (
            windows[starts[batch]] != windows[starts[batch + 1]]
        ).any(axis=1)
    return starts, np.flatnonzero(is_boundary)
