"""Language identification for multilingual documents (Lui et al., 2014).

Each language is modelled as a multinomial over the hashed byte n-grams of its words. A document is
a mixture in which every word is drawn from one language. Expectation-maximisation estimates the
mixture proportions, and a language is added to the document's set only if it improves the
log-likelihood by more than a penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.multinomials import count_by_class
from foresift.llm.texts import (
    CHUNK_BYTES,
    LETTER_MASK,
    Texts,
    add_text_metrics,
    sum_by_group,
    sizes_to_offsets,
    offsets_to_group_ids,
    mix_hashes,
)
from foresift.operators.bounded import collect_bounded
from foresift.operators.columns import named

UNDETERMINED = "und"
MAX_LANGUAGES = 512
BUCKET_BITS = 16
NGRAM_BYTES = (2, 4)
MAX_WORD_BYTES, PIECE_BYTES = 32, 6
UNSEEN_SHARE = 0.01
# Names and typos can look foreign, so this floor stops a single word from ruling out a language.
MIN_WORD_LIKELIHOOD = 1e-3
MAX_ITERATIONS = 50
TOLERANCE = 2e-3
PREDICTION_FIELDS = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


def _split_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return the words and each text's word offsets, splitting overlong tokens into short pieces.

    Otherwise, a passage in a script without spaces would carry the weight of a single word.
    """
    tokens, offsets = texts.split(LETTER_MASK)
    n_splits = np.where(
        tokens.sizes > MAX_WORD_BYTES, (tokens.sizes - 1) // PIECE_BYTES, 0
    )
    token_ids = offsets_to_group_ids(split_offsets := sizes_to_offsets(n_splits))
    splits = tokens.offsets[token_ids] + PIECE_BYTES * (
        1 + np.arange(len(token_ids)) - split_offsets[token_ids]
    )
    # Move any split point inside a UTF-8 character back to the character's leading byte.
    for _ in range(3):
        splits -= tokens.data.take(splits) & 0xC0 == 0x80
    return (
        Texts(tokens.data, np.insert(tokens.offsets, token_ids + 1, splits)),
        offsets + split_offsets[offsets],
    )


def _build_vocabulary(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return a vocabulary, the index in it of each word with a letter, and each text's offsets.

    Vocabulary entries are lowercased and have a trailing space.
    """
    words, offsets = _split_words(texts)
    unique_words, word_ids = words.distinct()
    try:
        strings = unique_words.to_arrow().cast(pa.string())
    except pa.ArrowInvalid:
        strings = pa.array(unique_words.decoded())
    has_letter = pc.match_substring_regex(strings, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    vocabulary = Texts.of(pc.binary_join_element_wise(pc.utf8_lower(strings), "", " "))
    return (
        vocabulary,
        word_ids[has_letter],
        sizes_to_offsets(sum_by_group(has_letter, offsets)),
    )


def _ngram_buckets(vocabulary: Texts) -> np.ndarray:
    """Hash the n-grams ending at each byte, truncated at the word start, with one row per length."""
    positions = np.arange(len(vocabulary.data)) - vocabulary.offsets[:-1].repeat(
        vocabulary.sizes
    )
    data = vocabulary.data.astype(np.uint64)
    packed_bytes = sum(
        np.roll(data, lag) * (positions >= lag) << 8 * lag for lag in range(4)
    )
    ngrams = np.stack([packed_bytes % (1 << 8 * n) * 8 + n for n in NGRAM_BYTES])
    return (mix_hashes(ngrams) >> (64 - BUCKET_BITS)).view(np.int64)


def _training_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, word_ids, _ = _build_vocabulary(texts)
    counts = np.bincount(word_ids, minlength=len(vocabulary)).repeat(vocabulary.sizes)
    return _ngram_buckets(vocabulary).ravel(), np.tile(counts, len(NGRAM_BYTES))


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names, with one row of n-gram log-probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def word_likelihoods(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word likelihoods and each text's word offsets.

        Each word's likelihoods are relative to that of its most likely language.
        """
        vocabulary, word_ids, offsets = _build_vocabulary(texts)
        buckets = _ngram_buckets(vocabulary)
        byte_log_probs = (
            row.take(buckets).sum(axis=0) for row in self.log_probabilities
        )
        log_probs = np.stack(
            [sum_by_group(row, vocabulary.offsets) for row in byte_log_probs]
        )
        likelihoods = np.exp(log_probs - log_probs.max(axis=0)).clip(
            min=MIN_WORD_LIKELIHOOD
        )
        return likelihoods.take(word_ids, axis=1), offsets


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null ``lang``, including duplicates.

    Languages with no words are omitted. More than ``MAX_LANGUAGES`` languages raises an error,
    because the model is broadcast.
    """
    labelled = docs.select(
        named(text).alias("text"), named(lang).cast("string").alias("lang")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    lang_rows = collect_bounded(
        labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in lang_rows)
    class_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    shape = (len(languages), 1 << BUCKET_BITS)
    counts = count_by_class(labelled, "text", class_index, shape, _training_buckets)
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    smoothed = (1 - UNSEEN_SHARE) * frequencies + UNSEEN_SHARE / shape[1]
    return LanguageModel(
        [languages[i] for i in observed], np.log(smoothed).astype(np.float32)
    )


def estimate_shares(
    likelihoods: np.ndarray, sizes: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation until each text's language shares converge.

    ``likelihoods`` has one column per word, ``sizes`` holds the word count of each text, and
    ``initial`` has one column per text. A language with an initial share of 0 remains at 0. Each
    text is estimated independently.
    """
    shares = initial / initial.sum(axis=0)
    active = np.arange(len(sizes))
    for _ in range(MAX_ITERATIONS):
        posteriors = likelihoods * shares[:, active].repeat(sizes, axis=1)
        posteriors /= posteriors.sum(axis=0)
        updated = sum_by_group(posteriors, sizes_to_offsets(sizes)) / sizes
        unconverged = np.abs(updated - shares[:, active]).max(axis=0) > TOLERANCE
        shares[:, active] = updated
        if not unconverged.any():
            break
        if not unconverged.all():
            likelihoods = likelihoods.compress(unconverged.repeat(sizes), axis=1)
            active = active[unconverged]
            sizes = sizes[unconverged]
    return shares


def select_languages(
    likelihoods: np.ndarray, sizes: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Select each text's languages by penalised likelihood and return their shares (0 for others).

    Languages are added greedily in descending order of their share in the full mixture, as long as
    each improves the log-likelihood by more than the text's penalty.
    """
    full_mixture = estimate_shares(
        likelihoods, sizes, np.ones((len(likelihoods), len(sizes)), "f4")
    )
    ranks = (-full_mixture).argsort(axis=0, kind="stable").argsort(axis=0)
    shares = np.zeros_like(full_mixture)
    best_scores = np.full(len(sizes), -np.inf)
    active = np.arange(len(sizes))
    for n_languages in range(1, len(likelihoods) + 1):
        initial = (full_mixture * (ranks < n_languages))[:, active]
        candidate = estimate_shares(likelihoods, sizes, initial)
        log_probs = np.log(
            (likelihoods * candidate.repeat(sizes, axis=1)).sum(axis=0), dtype=float
        )
        scores = (
            sum_by_group(log_probs, sizes_to_offsets(sizes))
            - n_languages * penalties[active]
        )
        improved = scores > best_scores[active]
        if not improved.any():
            break
        likelihoods = likelihoods.compress(improved.repeat(sizes), axis=1)
        active, sizes = active[improved], sizes[improved]
        shares[:, active], best_scores[active] = (
            candidate[:, improved],
            scores[improved],
        )
    return shares


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    penalty: float = 7.0,
    penalty_per_word: float = 0.02,
) -> DataFrame:
    """Add a ``languages`` column with each full text's languages and word shares, largest first.

    ``lang_pred`` and ``score`` hold the top language and its share, with ties broken by name. Each
    language incurs ``penalty`` plus ``penalty_per_word`` for every word, in nats of log-likelihood.

    Null texts and texts without letters get ``und``, a score of 0 and no languages, as do all texts
    if the model is empty. Predictions depend only on the text, so duplicate rows get the same
    result. A very long text is held in memory in full, with a few numbers per word and language.
    Empty input produces an empty result. Other columns are preserved unless they have the same name
    as an output column.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(texts: Texts) -> list[list]:
        mixtures = [[] for _ in range(len(texts))]
        if languages:
            likelihoods, offsets = LanguageModel(
                languages, broadcast_log_probs.value
            ).word_likelihoods(texts)
            non_empty = np.flatnonzero(np.diff(offsets))
            sizes = np.diff(offsets)[non_empty]
            shares = select_languages(
                likelihoods, sizes, penalty + penalty_per_word * sizes
            )
            for index, text_shares in zip(non_empty, shares.T.clip(max=1).tolist()):
                detected = [
                    (lang, share)
                    for lang, share in zip(languages, text_shares)
                    if share
                ]
                mixtures[index] = sorted(detected, key=lambda entry: -entry[1])
        top_predictions = [
            mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures
        ]
        return [*zip(*top_predictions), mixtures]

    return add_text_metrics(
        docs,
        text,
        PREDICTION_FIELDS,
        predict,
        8 * CHUNK_BYTES // max(len(languages), 8),
    )
