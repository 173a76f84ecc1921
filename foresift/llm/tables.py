"""Readers for the tables in a data directory, each stored as ``<name>.parquet``.

``documents`` has doc_id, text, lang, source and n_chars. ``labels`` has 0/1 quality and toxic flags
for a subset of doc_ids. ``pages`` has page_id, url and html. ``embeddings`` has vec_id and
embedding.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Mixing weights, assigned round-robin to the document sources.
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
