"""Score similarity to trusted text using the importance weights of Xie et al. (2023).

Unigrams and bigrams are hashed into buckets. One multinomial is fitted to the trusted documents
and one to the raw corpus. A text's score is the mean log-likelihood ratio of its n-grams.

All rows contribute fully to the counts, but scoring is leave-one-out: a text and its duplicates
are excluded from both multinomials. Neither a trusted label nor heavy duplication can therefore
bias its score, and the trusted scores can be used to calibrate the threshold for clean text. The
raw multinomial is smoothed more heavily because raw text is more diverse. As a result, n-grams
absent from the trusted corpus lower a text's score even if they are rare.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.multinomials import count_by_class
from foresift.llm.texts import (
    DIGIT_MASK,
    LETTER_MASK,
    WHITESPACE_MASK,
    Texts,
    add_text_metrics,
    sum_by_group,
    offsets_to_group_ids,
    mix_hashes,
    hash_spans,
)
from foresift.operators.columns import named
from foresift.operators.joins import semi_join_keys
from foresift.operators.ranking import exact_quantiles
from foresift.session import materialize

logger = logging.getLogger(__name__)

# Additive smoothing per trusted bucket: a fixed pseudocount plus a fraction of the mean count.
PSEUDO_COUNT, PSEUDO_SHARE = 2.5, 0.5
RAW_SMOOTHING = 2
SIGNATURE_TOKENS, N_SIGNATURES = 5, 4
# Fraction of a text's near-duplicates that its signatures may fail to detect.
MISSED_DUPLICATE_RATE = 0.2
MIN_TOKENS, TAIL_TEXTS = 50, 10
# A trusted text whose log ratio is this far below the first decile is treated as mislabelled.
LOW_QUALITY_GAP = 0.25
# A token is a run of letters and digits, or a run of punctuation.
TOKEN_CLASS = np.select([WHITESPACE_MASK, LETTER_MASK | DIGIT_MASK], [0, 1], 2).astype(
    np.uint8
)


@dataclass(frozen=True)
class HashedTexts:
    """Unigram (row 0) and bigram (row 1) hash ``buckets``, and per-text MinHash ``signatures``."""

    buckets: np.ndarray
    bounds: np.ndarray
    signatures: np.ndarray

    @classmethod
    def of(cls, texts: Texts, bits: int) -> "HashedTexts":
        """Hash the n-grams ending at each token, padding each text with a start marker."""
        tokens, bounds = texts.split(TOKEN_CLASS)
        ngrams = [hash_spans(tokens.data, tokens.offsets[:-1], tokens.offsets[1:])]
        while len(ngrams) < SIGNATURE_TOKENS:
            prefix_hashes = np.insert(ngrams[-1], 0, 0)
            prefix_hashes[bounds] = 1
            ngrams.append(mix_hashes(mix_hashes(prefix_hashes[:-1]) + ngrams[0]))

        non_empty, hashes = np.flatnonzero(np.diff(bounds)), ngrams[-1]
        signatures = np.zeros((len(texts), N_SIGNATURES), np.uint64)
        for band in range(N_SIGNATURES):
            hashes = mix_hashes(hashes)
            for reducer in (np.minimum, np.maximum):
                signatures[non_empty, band] += reducer.reduceat(
                    hashes, bounds[non_empty]
                )
        full_hashes = np.stack(ngrams[:2]), mix_hashes(signatures)
        buckets, signatures = (
            (hashes >> 64 - bits).view(np.int64) for hashes in full_hashes
        )
        return cls(buckets, bounds, signatures)

    def means(self, token_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``token_values`` for each text, or 0 for a text with no tokens."""
        return sum_by_group(token_values, self.bounds) / np.diff(self.bounds).clip(
            min=1
        )


class CorpusCounts:
    """A corpus's n-gram counts per bucket (``hits``) and a sketch of row counts per signature."""

    def __init__(self, bucket_counts: np.ndarray, signature_counts: np.ndarray) -> None:
        self.hits = bucket_counts.astype(np.float32)
        self.total = float(bucket_counts.sum())
        self._copies = (
            (signature_counts - np.median(signature_counts))
            .clip(min=0)
            .astype(np.float32)
        )

    def copies(self, hashed: HashedTexts) -> np.ndarray:
        """Estimate how many rows exactly or nearly duplicate each text, from shared signatures."""
        return self._copies.take(hashed.signatures).max(axis=1).astype(float)


def token_log_ratios(
    hashed: HashedTexts, trusted: CorpusCounts, raw: CorpusCounts
) -> np.ndarray:
    """Return the mean log-likelihood ratio of the unigram and bigram ending at each token."""
    n_tokens = np.diff(hashed.bounds)
    n_buckets = len(raw.hits)
    text_bucket_ids = pd.factorize(
        (offsets_to_group_ids(hashed.bounds) * n_buckets + hashed.buckets).ravel()
    )[0]
    term_freqs = (
        np.bincount(text_bucket_ids)
        .astype(np.float32)
        .take(text_bucket_ids)
        .reshape(hashed.buckets.shape)
    )

    def repeat_per_token(text_values: np.ndarray) -> np.ndarray:
        return text_values.astype(np.float32).repeat(n_tokens)

    def leave_one_out(
        counts: CorpusCounts,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_copies = counts.copies(hashed)
        remaining_counts = np.maximum(
            counts.hits.take(hashed.buckets) - repeat_per_token(n_copies) * term_freqs,
            0,
        )
        return (
            remaining_counts,
            (counts.total - 2 * n_tokens * (n_copies > 0)).clip(min=0),
            n_copies,
        )

    (trusted_counts, trusted_total, _), (raw_upper, raw_total, n_copies) = (
        leave_one_out(trusted),
        leave_one_out(raw),
    )
    # Scale raw counts to the trusted total. Discount hits that may come from undetected duplicates.
    scale = trusted_total / raw_total.clip(min=1)
    raw_upper *= repeat_per_token(scale)
    raw_lower = (
        raw_upper
        - repeat_per_token(scale * MISSED_DUPLICATE_RATE * (n_copies - 1).clip(min=0))
        * term_freqs
    )
    alpha = PSEUDO_COUNT + PSEUDO_SHARE * trusted.total / n_buckets
    normalizer = (trusted_total + RAW_SMOOTHING * alpha * n_buckets) / (
        trusted_total + alpha * n_buckets
    )
    ratios = (
        (trusted_counts + alpha)
        / (trusted_counts.clip(raw_lower, raw_upper) + RAW_SMOOTHING * alpha)
        * repeat_per_token(normalizer)
    )
    return np.log(ratios[0] * ratios[1], dtype=float) / 2


@dataclass(frozen=True)
class Threshold:
    """The minimum score for clean text: ``margin`` below the ``low`` quantile of trusted scores."""

    low: float = -math.inf
    margin: float = 0.0
    token_deviation: float = 0.0

    @classmethod
    def below(cls, scores: DataFrame) -> "Threshold":
        """Fit a threshold to trusted ``ratio`` scores; the margin is twice the lower tail's width."""
        [first_decile] = exact_quantiles(scores, "ratio", [0.1])
        inliers = scores.where(F.col("ratio") >= first_decile - LOW_QUALITY_GAP)
        tail_fraction = np.clip(TAIL_TEXTS / inliers.count(), 0.1, 0.5)
        low, tail_start = exact_quantiles(inliers, "ratio", [0.01, tail_fraction])
        return cls(
            low, 2 * (tail_start - low), *exact_quantiles(inliers, "deviation", [0.5])
        )

    def at(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the threshold per token count, with a margin of at least three standard errors."""
        standard_error = self.token_deviation / np.sqrt(n_tokens.clip(min=1))
        return self.low - np.maximum(self.margin, 3 * standard_error)


@dataclass(frozen=True)
class LikenessModel:
    """Fixed-size counts for the trusted and raw multinomials, and the score ``threshold``."""

    trusted: CorpusCounts
    raw: CorpusCounts
    threshold: Threshold

    def judge(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's mean log-likelihood ratio and the threshold it must meet."""
        hashed = HashedTexts.of(texts, len(self.raw.hits).bit_length() - 1)
        ratios = hashed.means(token_log_ratios(hashed, self.trusted, self.raw))
        return [ratios, self.threshold.at(np.diff(hashed.bounds))]


def _count_corpus(docs: DataFrame, bits: int) -> CorpusCounts:
    n_buckets = 1 << bits

    def hash_to_buckets(texts: Texts) -> tuple[np.ndarray, None]:
        hashed = HashedTexts.of(texts, bits)
        signatures = hashed.signatures[np.diff(hashed.bounds) > 0]
        return np.append(hashed.buckets, signatures + n_buckets), None

    return CorpusCounts(
        *count_by_class(
            docs, "text", F.lit(0), (1, 2 * n_buckets), hash_to_buckets
        ).reshape(2, -1)
    )


def _score_trusted_docs(
    docs: DataFrame, bits: int, trusted: CorpusCounts, raw: CorpusCounts
) -> DataFrame:
    """Score trusted texts, drop short ones, and keep the lowest score per key and per signature."""

    def score_batch(texts: Texts) -> list[np.ndarray]:
        hashed = HashedTexts.of(texts, bits)
        ratios = token_log_ratios(hashed, trusted, raw)
        means = hashed.means(ratios)
        stddevs = np.sqrt((hashed.means(ratios**2) - means**2).clip(min=0))
        signatures = hashed.signatures[:, 0] << bits | hashed.signatures[:, 1]
        return [means, stddevs, signatures, np.diff(hashed.bounds)]

    schema = "ratio double, deviation double, signature bigint, n_tokens bigint"
    scored = add_text_metrics(docs, "text", schema, score_batch).where(
        F.col("n_tokens") >= MIN_TOKENS
    )
    min_score = F.min(F.struct("ratio", "deviation", "signature")).alias("lowest")
    scores_by_key = scored.groupBy("key").agg(min_score).select("lowest.*")
    return materialize(
        scores_by_key.groupBy("signature").agg(min_score).select("lowest.*")
    )


def fit_likeness_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bucket_bits: int = 20,
    *,
    min_trusted: int = 10,
) -> LikenessModel:
    """Fit the raw multinomial to all ``docs`` and the trusted one to those in ``trusted_ids``.

    The threshold is derived from exact quantiles of all trusted scores. Null, duplicate and
    unknown ids are ignored. With fewer than ``min_trusted`` distinct trusted texts (for example,
    on empty input), the threshold cannot be estimated: it is set to negative infinity and a
    warning is logged.
    """
    corpus = docs.select(named(key).alias("key"), named(text).alias("text"))
    trusted_docs = semi_join_keys(
        corpus, trusted_ids.select(named(key).alias("key")), "key"
    )
    trusted = _count_corpus(trusted_docs, bucket_bits)
    raw = _count_corpus(corpus, bucket_bits)
    scores = _score_trusted_docs(trusted_docs, bucket_bits, trusted, raw)
    if (n_texts := scores.count()) < max(min_trusted, 1):
        logger.warning(
            "Only %d texts are trusted; likeness will reject nothing.", n_texts
        )
        return LikenessModel(trusted, raw, Threshold())
    return LikenessModel(trusted, raw, Threshold.below(scores))
