"""Test sentiment, stop words, vocabularies and encodings with inline and joined lookup tables."""

from math import log

import pytest
from pyspark.sql import functions as F

from foresift.operators import joins, lookups, terms, words
from tests.support import assert_rows_equal, get_partition_sizes


@pytest.fixture(params=["inline", "joined"])
def any_lookup(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(lookups, "MAX_INLINE_ENTRIES", 0)


@pytest.fixture
def stop_words(spark):
    return spark.createDataFrame([("the",), ("the",), (None,)], "word string")


@pytest.fixture
def documents(spark):
    rows = [(1, ["b", "a", "b", "c", "b"]), (2, ["a", "a"]), (3, [])]
    return spark.createDataFrame(rows, "id int, tokens array<string>")


@pytest.mark.usefixtures("any_lookup")
def test_sentiment_is_null_only_when_no_tokens_remain(spark, stop_words):
    word_scores = [("good", 1), ("good", 2), ("bad", -2), ("the", 5), ("odd", None)]
    lexicon_df = spark.createDataFrame(word_scores, "word string, score int")
    expected = [("Good, good bad the", 4), ("plain odd", 0)]
    expected += [(text, None) for text in ("the", "", None)]
    texts_df = spark.createDataFrame([row[:1] for row in expected * 2], "text string")
    assert_rows_equal(
        words.add_sentiment(texts_df, ["text"], lexicon_df, stop_words), expected * 2
    )


@pytest.mark.usefixtures("any_lookup")
def test_stop_word_removal_preserves_order_and_duplicates(spark, stop_words):
    df = spark.createDataFrame(
        [(["b", "the", "", "b", "the,"],), ([],)], "tokens array<string>"
    )
    filtered_df = words.remove_stop_words(df, F.col("tokens"), stop_words)
    assert_rows_equal(filtered_df, [(["b", "", "b", "the,"],), ([],)])
    assert_rows_equal(
        words.remove_stop_words(df, F.col("tokens"), stop_words.limit(0)), df
    )


@pytest.mark.usefixtures("without_automatic_help")
def test_frequent_words_do_not_skew_partitions_when_lookup_exceeds_broadcast_limit(
    spark,
):
    numbered_word = F.concat(F.lit("w"), "id").alias("word")
    large_lookup_df = spark.range(0, 2 * joins.MAX_BROADCAST_ROWS + 2, 2).select(
        numbered_word
    )
    bucket = F.col("id") % 3
    word = (
        F.when(bucket == 0, "w0")
        .when(bucket == 1, "unlisted")
        .when(F.col("id") != 5, numbered_word)
    )
    tokens_df = spark.range(36_000, numPartitions=8).select(word.alias("word"))

    partition_sizes = get_partition_sizes(
        words.drop_stop_words(tokens_df, large_lookup_df)
    )
    assert sum(partition_sizes) == 18_000 and max(partition_sizes) <= 4_500

    scored_df = words.score_words(
        tokens_df,
        large_lookup_df.withColumn("score", F.lit(2)),
        large_lookup_df.limit(0),
    )
    assert max(get_partition_sizes(scored_df)) <= 4_500
    assert_rows_equal(scored_df.groupBy("score").count(), [(0, 18_000), (2, 18_000)])


def test_stemming_can_reintroduce_duplicates(spark, stop_words):
    slugs_df = spark.createDataFrame(
        [("the-cats-cats-cat-3d",), (None,)], "slug string"
    )
    stemmed_df = words.extract_slug_terms(slugs_df, "slug", stop_words)
    assert_rows_equal(stemmed_df.select("terms"), [(["cat", "cat"],), ([],)])


@pytest.mark.usefixtures("any_lookup")
def test_vocabulary_is_pruned_by_total_count(documents):
    vocabulary_df = terms.vocabulary(documents, "tokens")
    assert_rows_equal(vocabulary_df, [("a", 3, 2), ("b", 3, 1), ("c", 1, 1)])
    matrix_df = terms.document_term_matrix(
        documents, "tokens", terms.prune_vocabulary(vocabulary_df, 3)
    )
    expected = [(1, [0, 1], ["a", "b"], [1, 3]), (2, [0], ["a"], [2]), (3, [], [], [])]
    assert_rows_equal(matrix_df.drop("tokens"), expected)


def test_tf_idf_counts_empty_documents(documents):
    rare_idf, common_idf = log(4 / 2), log(4 / 3)
    expected = [
        (1, "a", 1, 2, common_idf),
        (1, "b", 3, 1, 3 * rare_idf),
        (1, "c", 1, 1, rare_idf),
    ]
    assert_rows_equal(
        terms.tf_idf(documents, "id", "tokens"),
        [*expected, (2, "a", 2, 2, 2 * common_idf)],
    )
