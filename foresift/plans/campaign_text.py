"""Campaign text analysis: sentiment, word frequencies, keyword terms and topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numbers import flag
from foresift.functions.tokens import words
from foresift.models.topics import hashed_topic_mixtures
from foresift.operators.ranking import sort_by_count, top_k
from foresift.operators.sampling import sample_fraction
from foresift.operators.terms import document_term_matrix, prune_vocabulary, vocabulary
from foresift.operators.words import (
    add_sentiment,
    remove_stop_words,
    sentiment_by_word,
    extract_slug_terms,
    word_frequency,
)
from foresift.plans.campaign_features import KEY, campaign_clean_text
from foresift.session import materialize, ensure_min_partitions
from foresift.sources.inputs import (
    Source,
    load_scored_lexicon,
    load_opinion_lexicon,
    load_stop_words,
    load_table,
)
from foresift.sources.outputs import write_outputs

MIN_KEYWORD_COUNT = 150


def with_graded_sentiment(
    campaigns: DataFrame, source: Source, text_columns: Sequence[str] = ("description",)
) -> DataFrame:
    """Add a ``sentiment`` score for the text columns, using the source's scored lexicon."""
    spark = campaigns.sparkSession
    word_lists = (load_scored_lexicon(spark, source), load_stop_words(spark, source))
    return add_sentiment(campaigns, text_columns, *word_lists)


def with_keyword_counts(
    campaigns: DataFrame, source: Source, min_count: int = MIN_KEYWORD_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Return the campaigns with counts of the frequent keyword terms, and the fitted vocabulary."""
    stop_words = load_stop_words(campaigns.sparkSession, source)
    stemmed = materialize(
        extract_slug_terms(campaigns, "keywords", stop_words).drop("keywords")
    )
    vocab = prune_vocabulary(vocabulary(stemmed, "terms"), min_count)
    return document_term_matrix(stemmed, "terms", vocab), vocab


def signed_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Union the positive and negative word lists into one lexicon scored +1 and -1."""
    return load_opinion_lexicon(spark, source)


def sentiment_score(
    spark: SparkSession, source: Source, texts: Sequence[str] = ("description",)
) -> DataFrame:
    """Compute each campaign's sentiment as the sum of its words' lexicon scores."""
    campaigns = load_table(spark, source, "campaigns")
    return with_graded_sentiment(campaigns, source, texts).select(KEY, "sentiment")


def full_text_opinion(spark: SparkSession, source: Source) -> DataFrame:
    """Count positive minus negative words in each campaign's cleaned description, name and slug."""
    word_lists = (load_opinion_lexicon(spark, source), load_stop_words(spark, source))
    scored = add_sentiment(
        campaign_clean_text(spark, source), ["clean_text"], *word_lists
    )
    return scored.select(KEY, "sentiment")


def word_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Break each campaign's sentiment score down by word."""
    word_lists = (load_scored_lexicon(spark, source), load_stop_words(spark, source))
    return sentiment_by_word(
        load_table(spark, source, "campaigns"), KEY, ["description"], *word_lists
    )


def _training_word_counts(
    spark: SparkSession, source: Source, fraction: float = 1
) -> DataFrame:
    training = load_table(spark, source, "campaigns").filter(F.col("split") == "train")
    sampled = training if fraction == 1 else sample_fraction(training, KEY, fraction)
    return word_frequency(sampled, "description", load_stop_words(spark, source))


def word_frequency_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    frequent_above: int = 400,
    fraction: float = 1,
) -> DataFrame:
    """Count words in the training descriptions, and write the frequent ones by descending count.

    For a quick preview, set ``fraction`` to use a random sample of the campaigns.
    """
    counts = materialize(_training_word_counts(spark, source, fraction))
    is_frequent = F.col("n") > frequent_above
    frequent_words = sort_by_count(counts.filter(is_frequent), "n", ties=["word"])
    write_outputs(spark, output, {"frequent_words.csv": frequent_words})
    return counts.withColumn("frequent", is_frequent)


def top_description_words(
    spark: SparkSession, source: Source, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent words in the training descriptions."""
    return top_k(_training_word_counts(spark, source), "n", k, ties=["word"])


def keyword_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each campaign's keyword slug into stemmed terms."""
    campaigns = load_table(spark, source, "campaigns")
    stemmed = extract_slug_terms(campaigns, "keywords", load_stop_words(spark, source))
    return stemmed.select(KEY, "terms", F.array_size("terms").alias("n_terms"))


def keyword_vocabulary(
    spark: SparkSession, source: Source, min_count: int = MIN_KEYWORD_COUNT
) -> DataFrame:
    """Count keyword terms across all splits, and flag those frequent enough to be features."""
    vocab = vocabulary(keyword_terms(spark, source), "terms")
    return vocab.withColumn("kept", F.col("term_count") >= min_count)


def keyword_term_matrix(
    spark: SparkSession, source: Source, min_count: int = MIN_KEYWORD_COUNT
) -> DataFrame:
    """Count the frequent keyword terms in each campaign, using one vocabulary for all splits."""
    slugs = load_table(spark, source, "campaigns").select(KEY, "split", "keywords")
    term_matrix, vocab = with_keyword_counts(slugs, source, min_count)
    vocab_size = F.lit(vocab.count()).alias("vocabulary_size")
    return term_matrix.select(KEY, "split", "terms", "counts", vocab_size)


def campaign_topic_flags(
    spark: SparkSession, source: Source, n_topics: int = 7
) -> DataFrame:
    """Fit a topic model on the descriptions, and one-hot encode each campaign's main topic."""
    campaigns = ensure_min_partitions(
        load_table(spark, source, "campaigns").select(KEY, "description")
    )
    documents = remove_stop_words(
        campaigns, words(F.col("description")), load_stop_words(spark, source)
    )
    mixtures = hashed_topic_mixtures(documents.drop("description"), "tokens", n_topics)
    main_topic = F.col("main_topic")
    return mixtures.select(
        KEY,
        F.array_size("tokens").alias("n_words"),
        (main_topic + 1).alias("topic"),
        F.array_max("mixture").alias("topic_share"),
        F.array(*(flag(main_topic == topic) for topic in range(n_topics))).alias(
            "flags"
        ),
    )
