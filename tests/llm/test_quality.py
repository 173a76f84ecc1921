"""Tests for quality metrics against a pure-Python reference, and filter decisions against labels."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa

from foresift.llm.likeness import HashedTexts, Threshold, fit_likeness_model
from foresift.llm.quality import evaluate_quality
from foresift.llm.reports import quality_verdicts
from foresift.llm.texts import Texts
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def ids(spark, values):
    return make_dataframe(spark, [(value,) for value in values], "doc_id bigint")


def generate_gibberish(seed, alphabet="0123456789abcdef"):
    """Generate synthetic low-quality text, resembling a hex dump by default."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(150))


def test_metrics_for_edge_case_rows(spark):
    repeated_text = generate_text(1, 15)
    rows = make_edge_case_documents() + [
        make_document(1, "a a a a"),
        make_document(2, "a b"),
        make_document(3, "c a b c"),
        make_document(4, f"{repeated_text} {generate_text(2, 30)} {repeated_text}"),
        make_document(5, f"{repeated_text} {generate_text(2, 29)} {repeated_text}"),
        make_document(6, "<b>\r\n<b>\n<b>\r\n#*$%&|"),
    ]
    docs = add_conflicting_columns(make_dataframe(spark, rows))
    scored_df = evaluate_quality(
        docs, fit_likeness_model(docs, ids(spark, [-6, -6, None, 99]))
    )
    assert_rows_equal(
        scored_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(row[0], *reference_base_metrics(row[1])) for row in rows],
    )
    assert scored_df.filter("base_failed and kept").isEmpty()
    assert get_physical_plan(scored_df.filter("kept")).count("ArrowEvalPython") == 1


def test_drops_spam_and_keeps_unlabelled_clean_text(spark):
    clean_rows = [
        make_document(n, generate_text(n, 150, ("en", "de")[n % 2])) for n in range(200)
    ]
    # Deliberately corrupted to resemble navigation menus and symbol spam.
    separators = (" | ", "### ")
    spam_rows = [
        make_document(n, generate_text(n, 150).replace(" ", separators[n % 2]))
        for n in range(200, 230)
    ]
    docs = make_dataframe(spark, clean_rows + spam_rows)
    scored_df = evaluate_quality(docs, fit_likeness_model(docs, ids(spark, range(100))))
    assert scored_df.filter("base_failed").isEmpty()
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(n, n < 200) for n in range(230)]
    )


def test_drops_random_token_gibberish(spark):
    gibberish = [generate_gibberish(n) for n in range(10)] + [
        generate_gibberish(n, ascii_lowercase) for n in range(10)
    ]
    texts = [generate_text(n, 150) for n in range(200)] + gibberish
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    scored_df = evaluate_quality(docs, fit_likeness_model(docs, ids(spark, range(100))))
    assert scored_df.filter("base_failed").isEmpty()
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(n, n < 200) for n in range(220)]
    )


def test_keeps_clean_text_with_many_near_duplicates(spark):
    near_duplicates = [
        make_document(n, f"{generate_text(999, 150)} {generate_text(n, 1)}")
        for n in range(200, 300)
    ]
    docs = make_dataframe(
        spark,
        [make_document(n, generate_text(n, 150)) for n in range(200)] + near_duplicates,
    )
    trusted_ids = ids(spark, range(100))
    assert (
        evaluate_quality(docs, fit_likeness_model(docs, trusted_ids))
        .filter("!kept")
        .isEmpty()
    )


def test_drops_heavily_duplicated_gibberish_and_keeps_clean_duplicates(spark):
    texts = (
        [generate_text(n, 150) for n in range(200)]
        + [generate_text(999, 150)] * 200
        + [generate_gibberish(1)] * 200
    )
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    scored_df = evaluate_quality(docs, fit_likeness_model(docs, ids(spark, range(100))))
    assert scored_df.filter("base_failed").isEmpty()
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(n, n < 400) for n in range(600)]
    )


def test_drops_duplicated_keyword_stuffed_text(spark):
    # Deliberately corrupted: prose stuffed with a word that is frequent in the trusted corpus.
    spam_texts = [
        generate_text(min(n, 330), 150).replace(" ", " th ") for n in range(300, 400)
    ]
    texts = [generate_text(n, 150) for n in range(200)] + spam_texts
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    scored_df = evaluate_quality(docs, fit_likeness_model(docs, ids(spark, range(100))))
    assert scored_df.filter("base_failed").isEmpty()
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(n, n < 200) for n in range(300)]
    )


def hash_ngrams(text):
    return HashedTexts.of(Texts.of(pa.array([text])), bits=20).buckets.ravel().tolist()


def test_hash_buckets_correspond_to_unigrams_and_bigrams():
    text = f"{generate_text(1, 200)}, (x) ## x"
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    ngrams = [*tokens, *zip([None, *tokens], tokens)]
    buckets = hash_ngrams(text)
    assert (
        len(set(zip(ngrams, buckets, strict=True)))
        == len(set(ngrams))
        == len(set(buckets))
    )


def reference_log_ratio(text, trusted_texts, raw_texts):
    doc_ngrams = hash_ngrams(text)
    n_buckets = 1 << 20
    log_ratios = []
    trusted_counts, raw_counts = (
        Counter(n for doc in corpus for n in hash_ngrams(doc))
        for corpus in (trusted_texts, raw_texts)
    )
    smoothing = 2.5 + trusted_counts.total() / n_buckets / 2
    total = trusted_counts.total() - len(doc_ngrams) * (text in trusted_texts)
    for ngram in doc_ngrams:
        trusted_count = trusted_counts[ngram] - trusted_texts.count(
            text
        ) * doc_ngrams.count(ngram)
        copy_estimates = (
            raw_texts.count(text) + miss_rate * (raw_texts.count(text) - 1)
            for miss_rate in (0.2, 0)
        )
        residual_counts = (
            raw_counts[ngram] - copies * doc_ngrams.count(ngram)
            for copies in copy_estimates
        )
        lower, upper = (
            residual * total / (raw_counts.total() - len(doc_ngrams))
            for residual in residual_counts
        )
        raw_count = min(max(trusted_count, lower), upper)
        target_prob = (trusted_count + smoothing) / (total + smoothing * n_buckets)
        log_ratios.append(
            math.log(
                target_prob
                * (total + 2 * smoothing * n_buckets)
                / (raw_count + 2 * smoothing)
            )
        )
    return sum(log_ratios) / len(log_ratios)


def test_filters_on_reference_log_ratio_regardless_of_null_texts(spark):
    # Deliberately corrupted to resemble six navigation menus.
    menus = [generate_text(n, 50).replace(" ", " | ") for n in range(31, 37)]
    texts = [generate_text(min(n, 16), 50) for n in range(30)] + [
        generate_text(1, 50),
        *menus,
    ]
    docs = make_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    scored_df = evaluate_quality(docs, fit_likeness_model(docs, ids(spark, range(12))))
    expected_ratios = [
        (n, reference_log_ratio(text, texts[:12], texts))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", "log_ratio"), expected_ratios, tolerance=1e-6
    )
    assert scored_df.filter("base_failed or kept != (log_ratio >= threshold)").isEmpty()
    assert_rows_equal(scored_df.filter("!kept").select("doc_id"), zip(range(31, 37)))
    padded_df = docs.unionByName(
        spark.range(100, 400_100).toDF("doc_id"), allowMissingColumns=True
    )
    assert_rows_equal(
        evaluate_quality(docs, fit_likeness_model(padded_df, ids(spark, range(12)))),
        scored_df,
    )


def test_keeps_all_rows_of_clean_or_unlabelled_corpus(spark):
    docs = make_dataframe(
        spark, [make_document(n, generate_text(n, 150)) for n in range(200)]
    )
    assert (
        evaluate_quality(docs, fit_likeness_model(docs, ids(spark, range(80))))
        .filter("!kept")
        .isEmpty()
    )
    unlabelled_df = evaluate_quality(docs, fit_likeness_model(docs, ids(spark, [])))
    verdicts = unlabelled_df.select("log_ratio", "threshold", "kept").distinct()
    assert_rows_equal(verdicts, [(0.0, -math.inf, True)])


def test_large_trusted_set_is_counted_without_sampling(spark):
    docs = spark.range(260_000).selectExpr("id as doc_id", "'word' as text")
    model = fit_likeness_model(
        docs, spark.range(250_000).selectExpr("int(id) as doc_id")
    )
    assert (model.trusted.total, model.raw.total) == (2 * 250_000, 2 * 260_000)


def test_threshold_uses_exact_quantiles_excluding_outliers(spark):
    inliers = np.random.default_rng(1).random((10_000, 2)) / 10
    rows = [*map(tuple, inliers.tolist()), (-9.0, 9.0)]
    scores = make_dataframe(spark, rows, "ratio double, deviation double")
    p1, p10 = np.quantile(inliers[:, 0], [0.01, 0.1])
    median_deviation = np.quantile(inliers[:, 1], 0.5)
    assert Threshold.below(scores) == Threshold(p1, 2 * (p10 - p1), median_deviation)


def test_empty_table(spark):
    docs = make_dataframe(spark, [])
    assert (
        evaluate_quality(docs, fit_likeness_model(docs, ids(spark, [1]))).collect()
        == []
    )


def test_sample_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for row in read_table_rows(sample_dir, "documents"):
        assert tuple(
            verdicts[row["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == reference_base_metrics(row["text"])
    labels = read_table_rows(sample_dir, "labels")
    eligible_labels = [row for row in labels if not verdicts[row["doc_id"]].base_failed]
    n_correct = sum(
        verdicts[row["doc_id"]].kept == row["quality"] for row in eligible_labels
    )
    assert n_correct >= 0.98 * len(eligible_labels)
