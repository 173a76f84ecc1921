"""Word2Vec word embeddings, and document embeddings as the mean of their word vectors."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.session import materialize, get_shuffle_partitions

MIN_PARTITION_WORDS = 10_000
MAX_MODEL_NUMBERS = 2**31 - 2
# MLlib uses about 500 bytes per word on top of its vectors, on the driver and on every executor.
MAX_WORDS = 5_000_000
UNITS = "_units"


@dataclass(frozen=True)
class WordVectors:
    """The vocabulary (``word``, count ``n``, ``vector``) and the documents with their vectors."""

    words: DataFrame
    documents: DataFrame


def fit_word_vectors(
    documents: DataFrame,
    tokens: str,
    size: int = 3,
    seed: int = 1,
    max_words: int = MAX_WORDS,
) -> WordVectors:
    """Train a vector for every word in a token array column. Empty documents get zero vectors.

    MLlib collects and broadcasts the model as a single array. The vocabulary is counted first, and
    a ``ValueError`` is raised if it would not fit in that array or exceeds ``max_words``; it is
    never truncated.
    """
    documents = materialize(documents).withColumn(UNITS, F.col(tokens))
    words_df = documents.select(F.explode(tokens).alias("word"))
    counts_df = materialize(words_df.groupBy("word").agg(F.count("*").alias("n")))
    input_dfs = [counts_df.withColumn(UNITS, F.array("word")), documents]
    n_distinct, n_words = counts_df.agg(F.count("*"), F.sum("n")).first()
    if not n_distinct:
        zero_vector = F.array_repeat(F.lit(0.0), size)
        return WordVectors(
            *(df.drop(UNITS).withColumn("vector", zero_vector) for df in input_dfs)
        )
    if n_distinct * size > MAX_MODEL_NUMBERS:
        raise ValueError(
            f"MLlib cannot hold vectors of size {size} for {n_distinct:,} words."
        )
    if n_distinct > max_words:
        raise ValueError(
            f"There are {n_distinct:,} words; raise max_words if memory allows."
        )

    # MLlib trains on a single partition by default.
    n_partitions = min(
        math.ceil(n_words / MIN_PARTITION_WORDS),
        get_shuffle_partitions(counts_df.sparkSession),
    )
    estimator = Word2Vec(
        vectorSize=size, minCount=0, numPartitions=n_partitions, seed=seed
    )
    model = estimator.setInputCol(UNITS).setOutputCol("vector").fit(documents)
    vector = vector_to_array(F.col("vector"))
    embedded_dfs = (
        model.transform(df).drop(UNITS).withColumn("vector", vector) for df in input_dfs
    )
    return WordVectors(*embedded_dfs)
