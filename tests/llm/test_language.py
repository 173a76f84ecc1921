"""Test language identification on held-out documents, multilingual documents and edge cases."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from foresift.llm.language import (
    estimate_shares,
    fit_language_model,
    identify_languages,
    select_languages,
)
from foresift.llm.reports import language_predictions
from foresift.llm.texts import Texts
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(i, generate_text(i, 300, lang), lang)
        for lang in SYLLABLES
        for i in range(10)
    ]
    numeric_rows = [make_document(0, "1 2 3", "numbers")]
    return fit_language_model(
        add_conflicting_columns(
            make_dataframe(spark, rows + numeric_rows + make_edge_case_documents())
        )
    )


def test_held_out_accuracy(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_estimates_language_shares_in_multilingual_documents(spark, model):
    texts = [
        f"{generate_text(90, 280, 'de')} {generate_text(91, 120)}",
        f"{generate_text(92, 100)} {generate_text(93, 250, 'ru').upper()} {generate_text(94, 150, 'de')}",
        f"{generate_text(95, 400)} {generate_text(96, 1, 'ru')}",
    ]
    docs_df = make_dataframe(spark, [make_document(0, text) for text in texts])
    actual = identify_languages(docs_df, model).collect()
    expected = [{"de": 0.7, "en": 0.3}, {"ru": 0.5, "de": 0.3, "en": 0.2}, {"en": 1.0}]
    for row, shares in zip(actual, expected, strict=True):
        assert dict(row.languages) == pytest.approx(shares, abs=0.02)
        assert [entry.lang for entry in row.languages] == list(shares)
        assert (row.lang_pred, row.score) == row.languages[0]


def test_estimated_shares_maximise_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** [[6], [4]]
    grid = np.linspace(0, 1, 1001)[:, None]
    best_share = grid[
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(axis=1).argmax()
    ]
    shares = estimate_shares(likelihoods, np.array([300]), np.ones((2, 1)))
    assert shares[0] == pytest.approx(best_share, abs=0.01)


def test_script_without_spaces_is_weighted_by_length(spark):
    def generate_cjk_text(seed, n_chars):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x4F00), k=n_chars))
        )

    training_rows = [
        make_document(0, generate_cjk_text(0, 5_000), "zh"),
        make_document(1, generate_text(1, 2_000), "en"),
    ]
    texts = [
        f"x{generate_cjk_text(2, 2_000)} {generate_text(2, 5)}",
        f"{generate_cjk_text(3, 200)} {generate_text(3, 300)}",
    ]
    docs_df = make_dataframe(spark, [make_document(0, text) for text in texts])
    chinese_row, mixed_row = identify_languages(
        docs_df, fit_language_model(make_dataframe(spark, training_rows))
    ).collect()
    assert chinese_row.languages == [("zh", 1.0)]
    assert dict(mixed_row.languages) == pytest.approx(
        {"en": 0.75, "zh": 0.25}, abs=0.02
    )


def test_likelihoods_match_ngram_frequency_products_and_ties_break_by_name(spark):
    def extract_ngrams(word):
        ends = range(1, len(word) + 2)
        return [(n, f"{word} "[max(end - n, 0) : end]) for end in ends for n in (2, 4)]

    corpora = {"a": "ab ab abc b", "b": "ab abc abc b b", "c": "ab ab abc b"}
    model = fit_language_model(
        make_dataframe(spark, [make_document(0, corpora[lang], lang) for lang in "cba"])
    )
    ngram_counts = [
        Counter(ngram for token in text.split() for ngram in extract_ngrams(token))
        for text in corpora.values()
    ]
    for word in ("ab", "abc", "b"):
        expected = [
            math.prod(counts[ngram] / counts.total() for ngram in extract_ngrams(word))
            for counts in ngram_counts
        ]
        actual, _ = model.word_likelihoods(Texts.of(pa.array([word])))
        assert actual[:, 0] == pytest.approx(
            np.divide(expected, max(expected)), rel=1e-3
        )
    assert (
        identify_languages(make_dataframe(spark, [make_document(0, "ab")]), model)
        .first()
        .lang_pred
        == "a"
    )


@pytest.mark.parametrize("uses", [(200, 0, 0), (150, 2, 48), (40, 90, 70), (3, 190, 7)])
def test_select_languages_matches_exhaustive_search(uses):
    likelihoods = np.random.default_rng(1).uniform(1e-3, 0.05, (3, 200))
    likelihoods[np.repeat(range(3), uses), range(200)] = 1

    def penalised_log_likelihood(language_mask):
        shares = np.array(language_mask, float)[:, None]
        for _ in range(300):
            shares = (likelihoods * shares / (shares.T @ likelihoods)).mean(
                axis=1, keepdims=True
            )
        return np.log(shares.T @ likelihoods).sum() - 11 * sum(language_mask)

    actual = select_languages(likelihoods, np.array([200]), np.array([11.0]))
    assert tuple(actual[:, 0] > 0) == max(
        filter(any, product([False, True], repeat=3)), key=penalised_log_likelihood
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == sorted(SYLLABLES)
    docs_df = add_conflicting_columns(make_dataframe(spark, make_edge_case_documents()))
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
        else:
            assert row.lang_pred in (["en"] if row.text.count(" ") > 50 else SYLLABLES)


def test_handles_invalid_utf8(spark, model):
    malformed_df = spark.sql(
        "select concat('thing ', cast(x'ff41c3' as string), ' other') as text"
    )
    assert identify_languages(malformed_df, model).first().lang_pred == "en"


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_df = make_dataframe(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    docs_df = make_dataframe(spark, [make_document(1, "words")])
    assert (
        identify_languages(docs_df, fit_language_model(empty_df)).first().lang_pred
        == "und"
    )
