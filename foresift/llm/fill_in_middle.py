"""Fill-in-the-middle (FIM) transformation of training text (Bavarian et al., 2022).

Text stays UTF-8 encoded throughout. Python only computes the split points; Spark does the slicing
and concatenation.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.llm.texts import (
    WHITESPACE_MASK,
    Texts,
    sizes_to_offsets,
    temp_column_name,
    use_small_arrow_batches,
)
from foresift.operators.columns import named

CUT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")

SplitUnit = Literal["token", "character"]


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three segments of a FIM-formatted text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(inner in outer for inner, outer in permutations(tokens, 2))
        tails = [token[start:] for token in tokens for start in range(1, len(token))]
        if has_substring or any(
            token.startswith(tail) for token, tail in product(tokens, tails)
        ):
            raise ValueError(
                "Sentinels that contain or overlap each other cannot be read back."
            )


class Utf8OffsetIndex:
    """Converts between byte offsets and code point offsets in valid UTF-8.

    Only multi-byte characters are indexed, so the index is empty for ASCII text. Between two such
    characters, the offsets differ by a constant: the cumulative number of continuation bytes.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._byte_starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data.take(self._byte_starts)
        self._excess = sizes_to_offsets(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        self._char_starts = self._byte_starts - self._excess[:-1]

    def __len__(self) -> int:
        return len(self._byte_starts)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self._excess[np.searchsorted(self._byte_starts, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self._excess[np.searchsorted(self._char_starts, char_offsets)]
        )


def _token_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which a word ends, or a text starts or ends."""
    is_space = WHITESPACE_MASK.take(texts.data)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _find_split_points(
    texts: Texts, hashes: np.ndarray, unit: SplitUnit
) -> list[np.ndarray]:
    """Return the ``CUT_FIELDS`` arrays. ``hashes`` has two rows and one column per text."""
    index = Utf8OffsetIndex(texts.data)

    def sample_splits(unit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(unit_offsets)
        relative_offsets = np.vstack(
            [np.zeros_like(sizes), np.sort(hashes % (sizes + 1), axis=0)]
        )
        return sizes, unit_offsets[:-1] + relative_offsets

    if unit == "token":
        boundaries = _token_boundaries(texts)
        sizes, token_offsets = sample_splits(np.searchsorted(boundaries, texts.offsets))
        byte_offsets = boundaries[token_offsets]
        char_offsets = index.to_chars(byte_offsets)
    else:
        sizes, char_offsets = sample_splits(index.to_chars(texts.offsets))
        byte_offsets = index.to_bytes(char_offsets)
    return [sizes, *np.diff(char_offsets, axis=0), *np.diff(byte_offsets, axis=0)]


def _seeded_hashes(key: Column, seed: int) -> list[Column]:
    """Return four 32-bit hashes that depend only on the seed and the key."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")), 256)
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]


def _format_fim_text(
    text: Column, cuts: Column, form: Column, sentinels: Sentinels
) -> Column:
    def build_segment(sentinel: str, start: Column, *length: Column) -> Column:
        segment = F.substr(text.cast("binary"), start + 1, *length)
        return F.concat(F.lit(sentinel), segment.cast("string"))

    prefix = build_segment(sentinels.prefix, F.lit(0), cuts.prefix_bytes)
    middle = build_segment(sentinels.middle, cuts.prefix_bytes, cuts.middle_bytes)
    suffix = build_segment(sentinels.suffix, cuts.prefix_bytes + cuts.middle_bytes)
    return (
        F.when(form == "psm", F.concat(prefix, suffix, middle))
        .when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: SplitUnit = "token",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split ``percent`` of the texts at two random points and move the middle segment to the end.

    Adds or replaces these columns without a shuffle: ``n``, the text length in units; ``form``,
    one of "psm" (prefix, suffix, middle), "spm" or "plain" (unchanged); ``prefix_chars`` and
    ``middle_chars``, in code points and null for plain rows; and ``output``. A token is a word
    with its leading whitespace, or the trailing whitespace of a text.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Equal
    split points give an empty middle. Sampling is deterministic in the seed and the key (a null key
    is treated as empty), so duplicate rows and task retries give the same result. Invalid UTF-8
    bytes are replaced with U+FFFD. Each text is held in memory in full and takes about five times
    its size. Empty input gives empty output.
    """
    if unit not in ("token", "character"):
        raise ValueError(f"Unknown unit {unit!r}.")
    use_small_arrow_batches(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in CUT_FIELDS))
    def find_cuts(
        texts: pa.Array, first_hash: pa.Array, second_hash: pa.Array
    ) -> pa.Array:
        columns = _find_split_points(
            Texts.of(texts), np.vstack([first_hash, second_hash]), unit
        )
        return pa.StructArray.from_arrays(columns, CUT_FIELDS)

    valid_text = F.make_valid_utf8(F.coalesce(named(text).cast("string"), F.lit("")))
    *split_hashes, sample_hash, order_hash = _seeded_hashes(named(key), seed)
    is_ineligible = valid_text == ""
    for sentinel in astuple(sentinels):
        is_ineligible |= valid_text.contains(sentinel)
    sampled_form = (
        F.when((sample_hash % 100 >= percent) | is_ineligible, "plain")
        .when(order_hash % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    # Passing the struct through explode evaluates it once, however many columns reference it.
    split_spec = F.struct(
        find_cuts(valid_text.cast("binary"), *split_hashes).alias("cuts"),
        sampled_form.alias("form"),
    )
    temp_col = temp_column_name()
    cuts = F.col(temp_col).cuts
    form = F.col(temp_col).form
    columns = {
        "n": cuts.n,
        "form": form,
        "prefix_chars": F.when(form != "plain", cuts.prefix_chars),
        "middle_chars": F.when(form != "plain", cuts.middle_chars),
        "output": _format_fim_text(valid_text, cuts, form, sentinels),
    }
    return (
        docs.withColumn(temp_col, F.explode(F.array(split_spec)))
        .withColumns(columns)
        .drop(temp_col)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of ``fill_in_middle``."""

    def extract_segment(sentinel: str) -> Column:
        segment = F.substring_index(output, sentinel, -1)
        for delimiter in astuple(sentinels):
            segment = (
                segment
                if delimiter == sentinel
                else F.substring_index(segment, delimiter, 1)
            )
        return segment

    segments = map(
        extract_segment, (sentinels.prefix, sentinels.middle, sentinels.suffix)
    )
    return F.when(form == "plain", output).otherwise(F.concat(*segments))
