"""Vectorized word shingling: convert a batch of texts to sets of 64-bit shingle hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from foresift.llm.texts import (
    WHITESPACE_MASK,
    Texts,
    sum_by_group,
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_bounds,
    mix_hashes,
)

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _double_mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix_hashes(mix_hashes(hashes))


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in a flat array: set i is the sorted ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "ShingleSets":
        """Hash each text's ASCII-lowercased word shingles. Short texts yield a single shingle."""
        words, word_bounds = Texts(
            LOWERCASE_TABLE.take(texts.data), texts.offsets
        ).split(~WHITESPACE_MASK)
        vocabulary, codes = words.distinct()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_arrow().to_pylist()), "u8"
        )
        # Zero-pad each text so that shingles never span texts and a short text still fills one.
        n_padding = shingle_words - 1
        n_words = np.diff(word_bounds)
        padded = np.insert(
            vocab_hashes.take(codes), word_bounds[1:].repeat(n_padding), 0
        )
        window_hashes = padded[n_padding:]
        for offset in reversed(range(n_padding)):
            window_hashes = (
                mix_hashes(window_hashes) + padded[offset : offset + len(window_hashes)]
            )

        shingle_bounds = sizes_to_offsets(np.maximum(n_words - n_padding, n_words > 0))
        shifts = (
            word_bounds[:-1] + n_padding * np.arange(len(texts)) - shingle_bounds[:-1]
        )
        hashes = _double_mix_hashes(
            window_hashes.take(
                np.arange(shingle_bounds[-1]) + shifts.repeat(np.diff(shingle_bounds))
            )
        )
        for text_hashes in np.split(hashes, shingle_bounds[1:-1]):
            text_hashes.sort()
        run_bounds = find_run_bounds(hashes, shingle_bounds)
        return cls(
            hashes.take(run_bounds[:-1]), np.searchsorted(run_bounds, shingle_bounds)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.bounds)

    def signatures(self) -> np.ndarray:
        """Return a 64-bit signature for each set. Equal sets have equal signatures."""
        return sum_by_group(self.hashes, self.bounds).view(np.int64)

    def checksums(self) -> np.ndarray:
        """Return a second 64-bit hash that, together with the signature, identifies each set."""
        return sum_by_group(_double_mix_hashes(self.hashes), self.bounds).view(np.int64)

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shingle hashes and the signatures of their sets."""
        return self.hashes, self.signatures().take(offsets_to_group_ids(self.bounds))

    def to_arrow(self) -> pa.Array:
        """View the sets as an Arrow array of int64 lists."""
        return pa.ListArray.from_arrays(self.bounds, self.hashes.view(np.int64))
