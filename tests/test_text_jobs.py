"""Test text jobs with no SQL equivalent against Python references and synthetic data."""

import re
from collections import Counter
from math import log

import numpy as np
import pytest
from foresift.models import embeddings
from foresift.models.embeddings import fit_word_vectors
from foresift.models.topics import fit_topics, hashed_topic_mixtures
from foresift.plans import campaign_text, catalog, news
from tests.support import assert_rows_equal, read_table_rows


def test_sampled_word_counts_are_subset_of_full_counts(spark, sample_dir):
    def get_word_counts(fraction):
        counts_df = campaign_text.word_frequency_job(
            spark, sample_dir, fraction=fraction
        )
        return Counter({row.word: row.n for row in counts_df.collect()})

    full_counts = get_word_counts(1)
    sample_counts = get_word_counts(0.1)
    assert (
        sample_counts < full_counts
        and 0.05 < sample_counts.total() / full_counts.total() < 0.2
    )


def test_likelihood_bound_matches_mllib(spark, awkward_dir):
    model = fit_topics(
        news.news_filtered_tokens(spark, awkward_dir), "tokens", n_topics=4
    )
    metrics = model.quality().first()
    documents_df = model.corpus.documents
    assert metrics.log_likelihood == pytest.approx(
        model.lda.logLikelihood(documents_df)
    )
    assert metrics.log_perplexity == pytest.approx(
        model.lda.logPerplexity(documents_df)
    )


def test_fit_topics_recovers_synthetic_themes(spark):
    themes = {
        "food": ["rice", "bean", "salt"] * 4,
        "sport": ["ball", "goal", "team"] * 4,
    }
    df = spark.createDataFrame(
        list(themes.items()) * 30, "theme string, tokens array<string>"
    )
    topics_df = (
        fit_topics(df, "tokens", n_topics=2)
        .mixtures()
        .select("theme", "main_topic")
        .distinct()
    )
    assert sorted(row.main_topic for row in topics_df.collect()) == [0, 1]


def test_text_models_handle_empty_vocabulary(spark):
    df = spark.createDataFrame([([],)], "tokens array<string>")
    model = fit_topics(df, "tokens")
    assert model.top_terms(3).isEmpty() and model.term_weights().isEmpty()
    assert_rows_equal(model.mixtures().drop("counts"), [([], None, None)])
    assert_rows_equal(model.quality(), [(1, 0, 0, None, None)])
    assert_rows_equal(fit_word_vectors(df, "tokens").documents, [([], [0.0] * 3)])


def test_title_vector_is_mean_of_word_vectors(spark, data_dir):
    title_tokens = {
        str(row["article_id"]): list(filter(None, (row["title"] or "").split(" ")))
        for row in read_table_rows(data_dir, "news_articles")
    }
    rows = news.news_word_vectors_job(spark, data_dir).collect()
    word_vectors = {row.item: np.array(row[3:]) for row in rows if row.kind == "word"}
    word_counts = Counter(word for tokens in title_tokens.values() for word in tokens)
    expected = [
        ("word", word, n, *word_vectors[word]) for word, n in word_counts.items()
    ]
    for article_id, tokens in title_tokens.items():
        mean_vector = sum(
            (word_vectors[word] / len(tokens) for word in tokens), np.zeros(3)
        )
        expected.append(("title", article_id, len(tokens), *mean_vector))
    assert_rows_equal(rows, expected, tolerance=1e-6)
    assert 0 < np.ptp(list(word_vectors.values())) < np.inf


def test_rare_words_get_distinct_vectors_and_oversized_vocabulary_raises(
    spark, monkeypatch
):
    sentences = [(["common", "usual", f"rare{n}"],) for n in range(50)]
    df = spark.createDataFrame(sentences, "tokens array<string>")
    assert (
        fit_word_vectors(df, "tokens").words.select("vector").distinct().count() == 52
    )
    with pytest.raises(ValueError, match="52 words; raise max_words"):
        fit_word_vectors(df, "tokens", max_words=51)
    monkeypatch.setattr(embeddings, "MAX_MODEL_NUMBERS", 150)
    with pytest.raises(ValueError, match="52 words"):
        fit_word_vectors(df, "tokens")


def test_hashed_topics_count_all_tokens_beyond_default_vocabulary_size(spark):
    tokens_expr = (
        "transform(sequence(id * 100, id * 100 + 99), n -> string(n)) as tokens"
    )
    documents_df = spark.range(2_700).selectExpr(tokens_expr)
    rows = hashed_topic_mixtures(
        documents_df, "tokens", 2, iterations=1, max_buckets=500
    ).collect()
    assert {(row.counts.size, row.counts.values.sum()) for row in rows} == {(500, 100)}
    assert len(rows) == 2_700 and all(
        sum(row.mixture) == pytest.approx(1) for row in rows
    )


def test_hashed_topics_separate_themes_and_return_null_for_empty_documents(spark):
    tokens_expr = "transform(sequence(1, 30), n -> concat(id % 2, '-', hash(id, n) & 15)) as tokens"
    documents_df = spark.range(200).selectExpr("id % 2 as theme", tokens_expr)
    mixtures_df = hashed_topic_mixtures(documents_df, "tokens", n_topics=2)
    assignments = mixtures_df.select("theme", "main_topic").distinct().collect()
    assert sorted(topic for _, topic in assignments) == [0, 1]
    empty_document_df = spark.range(1).selectExpr(
        "cast(array() as array<string>) as tokens"
    )
    assert hashed_topic_mixtures(empty_document_df, "tokens").first().main_topic is None
