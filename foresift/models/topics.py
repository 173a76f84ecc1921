"""Topic modelling with latent Dirichlet allocation (LDA), over a vocabulary or hashed terms."""

import logging
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.models.topic_bound import log_likelihood_bound
from foresift.operators.bounded import local_table
from foresift.operators.terms import (
    DEFAULT_VOCABULARY_SIZE,
    MAX_BUCKETS,
    CountVectors,
    count_vectorize_deterministic,
    hashed_counts,
)
from foresift.session import materialize

logger = logging.getLogger(__name__)

TOPIC_COLLAPSE_THRESHOLD = 0.95
MAX_FIT_ATTEMPTS = 3


def _count_in_vocab_tokens() -> Column:
    return F.aggregate(
        F.unwrap_udt("counts")["values"], F.lit(0.0), lambda acc, x: acc + x
    )


def _with_topic_distributions(documents: DataFrame, lda: LDAModel | None) -> DataFrame:
    mixture = F.lit(None).cast("array<double>")
    if lda:
        documents = lda.transform(documents)
        mixture = F.when(
            _count_in_vocab_tokens() > 0, vector_to_array(F.col("topicDistribution"))
        )
    main_topic = (F.array_position("mixture", F.array_max("mixture")) - 1).cast("int")
    result_df = documents.withColumn("mixture", mixture).withColumn(
        "main_topic", main_topic
    )
    return result_df.drop("topicDistribution")


@dataclass(frozen=True)
class TopicModel:
    """An LDA model and its training corpus. ``lda`` is None if the corpus has no tokens."""

    corpus: CountVectors
    lda: LDAModel | None

    def top_terms(self, n_terms: int) -> DataFrame:
        """Return the top ``n_terms`` terms per ``topic``, with ``term_rank`` and probability."""
        topic_terms = self.lda.describeTopics(n_terms).collect() if self.lda else []
        rows = [
            (topic, rank, self.corpus.terms[index], weight)
            for topic, indices, weights in topic_terms
            for rank, (index, weight) in enumerate(zip(indices, weights), start=1)
        ]
        return self._table(rows, "topic int, term_rank int, term string, weight double")

    def term_weights(self) -> DataFrame:
        """Return the probability (``weight``) of every ``term`` in every ``topic``."""
        terms = []
        if self.lda:
            matrix = self.lda.topicsMatrix().toArray()
            terms = pd.DataFrame(
                {"term": self.corpus.terms, "row": list(matrix / matrix.sum(0))}
            )
        weights_df = self._table(terms, "term string, row array<double>")
        return weights_df.select("term", F.posexplode("row").alias("topic", "weight"))

    def mixtures(self) -> DataFrame:
        """Add each document's topic distribution (``mixture``) and zero-based ``main_topic``.

        Both are null for documents with no in-vocabulary tokens.
        """
        return _with_topic_distributions(self.corpus.documents, self.lda)

    def quality(self) -> DataFrame:
        """Return corpus counts, a ``log_likelihood`` lower bound and ``log_perplexity`` upper bound."""
        documents = self.corpus.documents
        bound = F.lit(
            log_likelihood_bound(self.lda, documents) if self.lda else None
        ).cast("double")
        n_tokens = F.zeroifnull(F.sum(_count_in_vocab_tokens().cast("long")))
        totals_df = documents.agg(
            F.count("*").alias("n_documents"),
            n_tokens.alias("n_tokens"),
            F.lit(len(self.corpus.terms)).alias("n_terms"),
            bound.alias("log_likelihood"),
        )
        return totals_df.withColumn(
            "log_perplexity", -F.try_divide("log_likelihood", "n_tokens")
        )

    def _table(self, data: pd.DataFrame | list[tuple], schema: str) -> DataFrame:
        return local_table(self.corpus.documents.sparkSession, data, schema)


def _has_collapsed(lda: LDAModel) -> bool:
    topic_masses = lda.topicsMatrix().toArray().sum(axis=0)
    return topic_masses.max() > TOPIC_COLLAPSE_THRESHOLD * topic_masses.sum()


def _fit_lda(
    counts_df: DataFrame, n_topics: int, iterations: int, seed: int
) -> LDAModel:
    """Fit LDA on the ``counts`` vectors, using every row in each iteration.

    A poor initialization can permanently collapse the model into a single topic, in which case
    the fit is retried with a new seed.
    """
    # MLlib's defaults (a low learning rate on 5% mini-batches) would barely move the model from
    # its random initialization.
    estimator = LDA(
        featuresCol="counts",
        k=n_topics,
        maxIter=iterations,
        subsamplingRate=1,
        learningOffset=1,
    )
    for attempt in range(MAX_FIT_ATTEMPTS):
        lda = estimator.setSeed(seed + attempt).fit(counts_df)
        if not _has_collapsed(lda):
            break
    else:
        logger.warning(
            "One topic swallowed the others in all %d starts of the fit.",
            MAX_FIT_ATTEMPTS,
        )
    return lda


def fit_topics(
    documents: DataFrame,
    tokens_col: str,
    n_topics: int = 10,
    iterations: int = 5,
    max_terms: int = DEFAULT_VOCABULARY_SIZE,
    seed: int = 1,
) -> TopicModel:
    """Fit an interpretable topic model on a vocabulary of the ``max_terms`` most frequent terms."""
    corpus = count_vectorize_deterministic(
        materialize(documents), tokens_col, max_terms
    )
    lda = (
        _fit_lda(corpus.documents, n_topics, iterations, seed) if corpus.terms else None
    )
    return TopicModel(corpus, lda)


def hashed_topic_mixtures(
    documents: DataFrame,
    tokens_col: str,
    n_topics: int = 10,
    iterations: int = 5,
    max_buckets: int = MAX_BUCKETS,
    seed: int = 1,
) -> DataFrame:
    """Fit LDA on hashed terms and add the same columns as ``TopicModel.mixtures``.

    Feature hashing uses every token, however large the vocabulary, without holding that vocabulary
    on the driver or in any task: the model has at most ``max_buckets`` weights per topic. The
    trade-off is that topics cannot be mapped back to words.
    """
    counts_df = hashed_counts(materialize(documents), tokens_col, max_buckets)
    has_no_tokens = counts_df.where(F.size(tokens_col) > 0).isEmpty()
    lda = None if has_no_tokens else _fit_lda(counts_df, n_topics, iterations, seed)
    return _with_topic_distributions(counts_df, lda)
