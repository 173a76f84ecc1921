"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar hashes."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.llm.gray_index import find_spanning_edges
from foresift.llm.texts import Texts, add_text_metrics, temp_column_name
from foresift.operators.columns import named
from foresift.operators.components import connected_components
from foresift.operators.joins import join_skewed
from foresift.session import materialize_as_parquet

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        repeat(SHINGLE_SEED),
    )
    bit_scores = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_scores > 0).view(np.int64).item()


def with_fingerprints(
    docs_df: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each text, as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half the ASCII-lowercased word
    shingles. Texts shorter than ``shingle_words`` yield a single shingle. Null texts and texts
    with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: Texts) -> list[list[int]]:
        return [
            [
                _compute_simhash(text_bytes, shingle_words)
                for text_bytes in texts.to_arrow().to_pylist()
            ]
        ]

    return add_text_metrics(docs_df, text, "fingerprint bigint", compute_fingerprints)


def _find_component_representatives(
    members_df: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's ``component`` and each component's ``smallest`` member.

    Fingerprints are deduplicated before any search or join.
    """
    agg_exprs = F.min("member").alias("own"), F.count("*").alias("n_rows")
    distinct_df = materialize_as_parquet(
        members_df.groupBy("fingerprint").agg(*agg_exprs)
    )
    nodes_df = connected_components(
        find_spanning_edges(distinct_df, max_distance), "a", "b"
    )
    assignments_df = distinct_df.join(
        materialize_as_parquet(nodes_df), F.col("fingerprint") == F.col("node"), "left"
    )
    assignments_df = assignments_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    ).drop("node")
    components_df = assignments_df.groupBy("component").agg(
        F.min("own").alias("smallest"), F.count("*").alias("n_fingerprints")
    )
    return assignments_df, components_df


def group_near_duplicates(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum key in the connected component, and is null only if all its
    keys are null. Null and empty texts all share fingerprint 0. Duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output. Each text is held in memory as
    a list of words, however long it is.
    """
    input_df = docs_df.select(named(key).alias("member"), named(text).alias("text"))
    members_df = materialize_as_parquet(
        with_fingerprints(input_df, "text", shingle_words).drop("text")
    )
    assignments_df, components_df = _find_component_representatives(
        members_df, max_distance
    )
    fingerprints_df = join_skewed(
        assignments_df, components_df, ["component"], "n_fingerprints"
    )
    component_ids_df = fingerprints_df.select(
        "fingerprint", "n_rows", F.col("smallest").alias("component_id")
    )
    grouped_df = join_skewed(members_df, component_ids_df, ["fingerprint"], "n_rows")
    return grouped_df.select(F.col("member").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` group.

    The row with the smallest key is kept (nulls last), with ties broken by a hash of the text.
    Among rows with the same key and text, the choice is arbitrary.
    """
    sort_key = F.struct(
        named(key).isNull().alias("unnamed"),
        named(key).alias("key"),
        F.xxhash64(named(text)).alias("content"),
    )
    input_df = docs_df.select(sort_key.alias("member"), named(text).alias("text"))
    members_df = with_fingerprints(input_df, "text", shingle_words)
    join_key = temp_column_name()
    representatives_df = _find_component_representatives(members_df, max_distance)[
        1
    ].select(F.col("smallest").alias(join_key))
    # Match the join key types exactly so that the deduplication and the join share one shuffle.
    keyed_df = docs_df.withColumn(
        join_key, sort_key.cast(representatives_df.schema[join_key].dataType)
    )
    return (
        keyed_df.dropDuplicates([join_key])
        .join(representatives_df, join_key, "left_semi")
        .drop(join_key)
    )
