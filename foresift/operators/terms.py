"""Vocabularies, term counts and TF-IDF over columns of token arrays."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.operators.bounded import local_table
from foresift.operators.joins import join_skewed
from foresift.operators.lookups import look_up_tokens
from foresift.operators.ranking import with_row_number, top_k
from foresift.session import materialize

DEFAULT_VOCABULARY_SIZE = 1 << 18
MAX_BUCKETS, BUCKETS_PER_TERM = 1 << 20, 2


def term_counts(documents: DataFrame, key: str, tokens_col: str) -> DataFrame:
    """Compute the term frequency ``tf`` per document and ``term``."""
    exploded = documents.select(key, F.explode(tokens_col).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count("*").cast("int").alias("tf"))


def vocabulary(documents: DataFrame, tokens_col: str) -> DataFrame:
    """Return each ``term`` with its total (``term_count``) and document (``doc_count``) frequency.

    Each document's distinct terms are appended to its tokens, so both counts take a single pass
    and one partially aggregated shuffle.
    """
    exploded = documents.select(
        F.array_size(tokens_col).alias("n_tokens"),
        F.posexplode(F.concat(tokens_col, F.array_distinct(tokens_col))).alias(
            "place", "term"
        ),
    )
    is_token = F.col("place") < F.col("n_tokens")
    return exploded.groupBy("term").agg(
        F.count_if(is_token).alias("term_count"),
        F.count_if(~is_token).alias("doc_count"),
    )


def index_terms(terms: DataFrame, order_by: Sequence[str] = ("term",)) -> DataFrame:
    """Add a zero-based ``term_index`` to a table of distinct terms."""
    numbered = with_row_number(materialize(terms), order_by, name="term_index")
    return materialize(
        numbered.withColumn("term_index", (F.col("term_index") - 1).cast("int"))
    )


def prune_vocabulary(terms: DataFrame, min_count: int) -> DataFrame:
    """Keep and index the terms with at least ``min_count`` occurrences."""
    return index_terms(terms.filter(F.col("term_count") >= min_count))


def document_term_matrix(
    documents: DataFrame, tokens_col: str, terms: DataFrame
) -> DataFrame:
    """Count the terms of an indexed vocabulary in each document.

    Adds the parallel arrays ``indices``, ``terms`` and ``counts``, in index order. They are empty
    for documents with no vocabulary terms.
    """
    joined = look_up_tokens(
        documents, F.col(tokens_col), terms.select("term", "term_index"), "_hits"
    )
    sorted_hits = F.array_sort(F.filter("_hits", lambda hit: hit["value"].isNotNull()))

    def run_end(hit: Column, index: Column) -> Column:
        return F.when(~hit.eqNullSafe(F.get("_hits", index + 1)), index + 1)

    def run_length(end: Column, index: Column) -> Column:
        return end - F.coalesce(F.get("_ends", index - 1), F.lit(0))

    matrix_columns = {
        "indices": F.array_distinct("_hits.value"),
        "terms": F.array_distinct("_hits.token"),
        "counts": F.transform("_ends", run_length),
    }
    return (
        joined.withColumn("_hits", sorted_hits)
        .withColumn("_ends", F.array_compact(F.transform("_hits", run_end)))
        .withColumns(matrix_columns)
        .drop("_hits", "_ends")
    )


@dataclass(frozen=True)
class CountVectors:
    """A fitted vectorizer, its vocabulary, and the documents with sparse ``counts`` vectors."""

    vectorizer: CountVectorizerModel
    terms: list[str]
    documents: DataFrame

    def vocabulary(self) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``term_index`` and ``term``."""
        rows = list(enumerate(self.terms))
        return local_table(
            self.documents.sparkSession, rows, "term_index int, term string"
        )

    def cells(self, key: str) -> DataFrame:
        """Return one row per document and ``term``, with its ``term_index`` and count ``n``."""
        vectors = self.documents.select(key, F.unwrap_udt("counts").alias("vector"))
        cells = vectors.select(
            key,
            F.inline(F.arrays_zip("vector.indices", "vector.values")).alias(
                "term_index", "n"
            ),
        )
        # Safe to broadcast: the vocabulary is bounded by the vectorizer's size limit.
        joined = cells.join(F.broadcast(self.vocabulary()), "term_index")
        return joined.select(key, "term", "term_index", F.col("n").cast("int"))


def count_vectorize(
    documents: DataFrame,
    tokens_col: str,
    max_terms: int = DEFAULT_VOCABULARY_SIZE,
    min_documents: int = 1,
) -> CountVectors:
    """Vectorize documents using the most frequent terms that occur in at least ``min_documents``.

    Terms are indexed by descending frequency.
    """
    vectorizer = CountVectorizer(
        inputCol=tokens_col,
        outputCol="counts",
        vocabSize=max_terms,
        minDF=min_documents,
    ).fit(documents)
    return CountVectors(
        vectorizer, vectorizer.vocabulary, vectorizer.transform(documents)
    )


def count_vectorize_deterministic(
    documents: DataFrame, tokens_col: str, max_terms: int = DEFAULT_VOCABULARY_SIZE
) -> CountVectors:
    """Vectorize documents using the ``max_terms`` most frequent terms, with deterministic indices.

    MLlib breaks frequency ties by task completion order, which makes even seeded models
    nondeterministic. To avoid this, the vectorizer is fitted on one row of the selected terms.
    """
    counts = (
        documents.select(F.explode(tokens_col).alias("term")).groupBy("term").count()
    )
    top_terms = top_k(counts, "count", max_terms, ties=["term"])
    vocab_df = materialize(
        top_terms.agg(F.sort_array(F.collect_list("term")).alias(tokens_col))
    )
    n_terms = vocab_df.select(F.size(tokens_col)).first()[0]
    fitted = count_vectorize(vocab_df, tokens_col, max(n_terms, 1))
    return replace(fitted, documents=fitted.vectorizer.transform(documents))


def hashed_counts(
    documents: DataFrame, tokens_col: str, max_buckets: int = MAX_BUCKETS
) -> DataFrame:
    """Add a ``counts`` vector by feature hashing, which counts every token without a vocabulary.

    Empty buckets cost a model as much as populated ones, so the number of buckets is based on an
    approximate distinct count of the terms.
    """
    terms = documents.select(F.explode(tokens_col).alias("term"))
    n_buckets = (
        1 + BUCKETS_PER_TERM * terms.agg(F.approx_count_distinct("term")).first()[0]
    )
    hasher = HashingTF(
        inputCol=tokens_col, outputCol="counts", numFeatures=min(n_buckets, max_buckets)
    )
    return hasher.transform(documents)


def tf_idf(documents: DataFrame, key: str, tokens_col: str) -> DataFrame:
    """Return ``tf``, ``df`` and ``weight`` = tf * ln((N + 1) / (df + 1)) per document and term.

    N is the number of documents, including those without tokens. The vocabulary size is unbounded.
    """
    n_documents = documents.count()
    counts = materialize(term_counts(documents, key, tokens_col))
    doc_frequencies = counts.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("tf") * F.ln((n_documents + 1) / (F.col("df") + 1))
    joined = join_skewed(counts, doc_frequencies, ["term"], "df")
    return joined.select(key, "term", "tf", "df", weight.alias("weight"))


def hashed_tf_idf(
    documents: DataFrame,
    tokens: Column,
    n_buckets: int,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Add the vectors ``counts`` (TF) and ``weights`` (TF-IDF) by feature hashing.

    Document frequencies come from ``corpus``, which defaults to ``documents``.
    """
    hasher = HashingTF(inputCol="_tokens", outputCol="counts", numFeatures=n_buckets)
    documents_tf, corpus_tf = (
        hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
        for df in (documents, documents if corpus is None else corpus)
    )
    if corpus_tf.isEmpty():
        return documents_tf.withColumn("weights", F.col("counts"))
    return (
        IDF(inputCol="counts", outputCol="weights")
        .fit(corpus_tf)
        .transform(documents_tf)
    )
