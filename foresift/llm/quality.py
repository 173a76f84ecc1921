"""Quality filters: hard limits on length and repetition, then similarity to trusted text."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.likeness import LikenessModel, Threshold
from foresift.llm.texts import (
    WHITESPACE_MASK,
    Texts,
    add_text_metrics,
    build_byte_mask,
    sum_by_group,
    offsets_to_group_ids,
)

MIN_WORDS = 50
IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
IS_NOT_NEWLINE = ~build_byte_mask(b"\n")
IS_WORD_CHARACTER_START = ~WHITESPACE_MASK & ~build_byte_mask(bytes(range(0x80, 0xC0)))
METRIC_FIELDS = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    log_ratio double, threshold double"""


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode integers as dense codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines, offsets = texts.split(IS_NOT_NEWLINE)
    line_doc_keys = lines.distinct()[1] * len(texts) + offsets_to_group_ids(offsets)
    is_duplicate = lines.count(~WHITESPACE_MASK) > 0
    is_duplicate[np.unique(line_doc_keys, return_index=True)[1]] = False
    return sum_by_group(is_duplicate, offsets)


def _count_repeated_words(words: Texts, offsets: np.ndarray) -> np.ndarray:
    (vocabulary, codes), doc_ids = words.distinct(), offsets_to_group_ids(offsets)
    bigrams = _factorize(
        (doc_ids[:-2] * len(vocabulary) + codes[:-2]) * len(vocabulary) + codes[1:-1]
    )
    trigram_starts = np.flatnonzero(doc_ids[:-2] == doc_ids[2:])
    trigrams = _factorize(
        bigrams[trigram_starts] * len(vocabulary) + codes[trigram_starts + 2]
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        trigram_starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return sum_by_group(is_repeated, offsets)


def evaluate_quality(
    docs: DataFrame,
    model: LikenessModel,
    text: str = "text",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
    min_log_ratio: float | None = None,
) -> DataFrame:
    """Add quality metrics computed on the full text, plus ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in a trigram that occurs more than once. ``base_failed`` is set if
    there are too few words or too many repeated words.

    Any other document is kept if its ``log_ratio`` is at least its ``threshold``, which is
    ``min_log_ratio`` if given and otherwise the model's threshold for that length.

    A null text is treated as empty and fails. Rows are evaluated independently, so duplicate rows
    get the same result and empty input produces empty output. Even a very long text is loaded
    fully into memory, using about 40 times its size. Other columns are preserved, unless an output
    column of the same name replaces them.
    """
    if min_log_ratio is not None:
        model = replace(model, threshold=Threshold(min_log_ratio))

    def compute_metrics(texts: Texts) -> list[np.ndarray]:
        words, offsets = texts.split(~WHITESPACE_MASK)
        return [
            np.diff(offsets),
            texts.count(IS_WORD_CHARACTER_START),
            texts.count(IS_SYMBOL),
            _count_duplicate_lines(texts),
            _count_repeated_words(words, offsets),
            *model.judge(texts),
        ]

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("log_ratio") >= F.col("threshold"))
    with_metrics = add_text_metrics(docs, text, METRIC_FIELDS, compute_metrics)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": is_kept})
