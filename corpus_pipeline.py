"""Pipeline that turns raw documents into packed training data.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages
read only the ``documents`` columns and ignore any others. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.llm.likeness import fit_likeness_model
from foresift.llm.mixing import (
    assign_cyclic_weights,
    add_size_and_quality,
    mix_sources,
    repeat_rows,
)
from foresift.llm.packing import pack_pieces
from foresift.llm.personal_data import mask_personal_data
from foresift.llm.quality import evaluate_quality
from foresift.llm.simhash import drop_near_duplicates
from foresift.llm.tables import SOURCE_WEIGHTS, read_table, read_trusted_ids
from foresift.llm.tokenizing import tokenize_and_chunk
from foresift.session import build_session, ensure_min_partitions
from foresift.sources.outputs import resolve_output_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, short, repetitive or dissimilar to the trusted set."""
    docs = ensure_min_partitions(docs.select(COLUMNS))
    evaluated = evaluate_quality(
        docs, fit_likeness_model(docs, read_trusted_ids(spark, sf_dir))
    )
    return evaluated.filter("kept").select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` where the text changed. Other rows are unchanged."""
    masked = mask_personal_data(
        ensure_min_partitions(docs.select(COLUMNS)).withColumn("raw", F.col("text"))
    )
    n_chars = F.when(F.col("text") != F.col("raw"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, preserving IDs. Drop those with no words."""
    docs = docs.select(COLUMNS)
    mixed = mix_sources(
        add_size_and_quality(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return repeat_rows(mixed).select(COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, and assign each chunk a position in a training sequence.

    Null text is treated as empty and produces only the end-of-document token.
    """
    packed = pack_pieces(
        tokenize_and_chunk(ensure_min_partitions(docs.select("doc_id", "text")))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("personal_data", mask_documents),
    ("source_mix", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet under ``output`` (by default, a new path in the shared checkpoint
    directory) for the next to read, so losing an executor only recomputes part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_dir(spark, output)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data-dir", required=True, help="holds documents and labels")
    parser.add_argument(
        "--output", required=True, help="gets a new folder for each stage"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
