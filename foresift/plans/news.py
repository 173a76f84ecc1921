"""Text models of Portuguese news articles: tokens, counts, topics and word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.tokens import split_tokens, whitespace_tokens
from foresift.models.embeddings import MAX_WORDS, fit_word_vectors
from foresift.models.topics import TopicModel, fit_topics
from foresift.operators.columns import union_splits
from foresift.operators.statistics import approx_frequent_items
from foresift.operators.terms import DEFAULT_VOCABULARY_SIZE, count_vectorize
from foresift.operators.words import drop_stop_words, explode_words, remove_stop_words
from foresift.session import materialize, ensure_min_partitions
from foresift.sources.inputs import Source, load_stop_words, load_table
from foresift.sources.outputs import write_outputs

KEY = "article_id"


def _load_articles(spark: SparkSession, source: Source, text_column: str) -> DataFrame:
    return ensure_min_partitions(
        load_table(spark, source, "news_articles").select(KEY, text_column)
    )


def news_filtered_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Split bodies on whitespace and remove Portuguese stop words, keeping order and duplicates."""
    tokenized = _load_articles(spark, source, "body").withColumn(
        "pieces", whitespace_tokens(F.col("body"))
    )
    filtered = remove_stop_words(
        tokenized, F.col("pieces"), load_stop_words(spark, source, "portuguese")
    )
    token_counts = (
        F.array_size("pieces").alias("n_tokens"),
        F.array_size("tokens").alias("n_kept"),
    )
    return filtered.select(KEY, *token_counts, "tokens")


def news_count_vectors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_articles: int = 2,
) -> DataFrame:
    """Count terms in at least ``min_articles`` articles, and write the vocabulary and vectors."""
    documents = materialize(news_filtered_tokens(spark, source).select(KEY, "tokens"))
    vectorized = count_vectorize(documents, "tokens", min_documents=min_articles)
    vectors = vectorized.documents.select(KEY, "counts")
    write_outputs(
        spark, output, {"vocabulary": vectorized.vocabulary(), "vectors": vectors}
    )
    return vectorized.cells(KEY)


def _fit_news_topics(
    spark: SparkSession,
    source: Source,
    n_topics: int,
    iterations: int = 5,
    max_terms: int = DEFAULT_VOCABULARY_SIZE,
) -> TopicModel:
    documents = news_filtered_tokens(spark, source).select(KEY, "tokens")
    return fit_topics(documents, "tokens", n_topics, iterations, max_terms)


def news_topics_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_topics: int = 10,
    n_terms: int = 3,
    max_terms: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Fit topics on the articles, write all term weights and return each topic's top terms."""
    model = _fit_news_topics(spark, source, n_topics, max_terms=max_terms)
    write_outputs(spark, output, {"term_weights": model.term_weights()})
    return model.top_terms(n_terms)


def news_document_topics(
    spark: SparkSession, source: Source, n_topics: int = 10
) -> DataFrame:
    """Return each article's topic distribution and main topic."""
    mixtures = _fit_news_topics(spark, source, n_topics).mixtures()
    return mixtures.select(
        KEY, F.array_size("tokens").alias("n_tokens"), "mixture", "main_topic"
    )


def topic_model_quality(
    spark: SparkSession, source: Source, n_topics: int = 10, iterations: int = 5
) -> DataFrame:
    """Return likelihood and perplexity bounds for the news topic model, for comparing fits."""
    param_columns = (
        F.lit(n_topics).alias("n_topics"),
        F.lit(iterations).alias("iterations"),
    )
    return (
        _fit_news_topics(spark, source, n_topics, iterations)
        .quality()
        .select(*param_columns, "*")
    )


def news_word_vectors_job(
    spark: SparkSession, source: Source, size: int = 3, max_words: int = MAX_WORDS
) -> DataFrame:
    """Fit word embeddings on the titles, and embed each title as the mean of its word vectors."""
    tokens = F.array_remove(split_tokens(F.col("title"), " "), "").alias("tokens")
    sentences = _load_articles(spark, source, "title").select(KEY, tokens)
    embeddings = fit_word_vectors(sentences, "tokens", size, max_words=max_words)
    titles = embeddings.documents.select(
        F.col(KEY).cast("string").alias("item"),
        F.array_size("tokens").alias("n"),
        "vector",
    )
    words = embeddings.words.withColumnRenamed("word", "item")
    components = (F.col("vector")[dim].alias(f"v{dim}") for dim in range(size))
    return union_splits({"word": words, "title": titles}, "kind").select(
        "kind", "item", "n", *components
    )


def approx_frequent_words(
    spark: SparkSession, source: Source, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Approximate the most frequent news words, using memory independent of vocabulary size."""
    occurrences = explode_words(_load_articles(spark, source, "body"), F.col("body"))
    filtered = drop_stop_words(
        occurrences, load_stop_words(spark, source, "portuguese")
    )
    frequent_words = approx_frequent_items(filtered, "word", share, error)
    return frequent_words.withColumnRenamed("total", "total_words")
