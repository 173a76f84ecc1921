"""Lookups and joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.functions.numbers import finite
from foresift.operators.bounded import MAX_BROADCAST_ROWS
from foresift.session import materialize_as_parquet, get_shuffle_partitions

MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 64
BITMAP_FILTER_WORDS = 1 << 20


def join_row_results(rows: DataFrame, results_df: DataFrame, key: str) -> DataFrame:
    """Left-join per-row results back on a unique key; rows without a result get nulls."""
    return rows.join(results_df, key, "left")


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    size: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join rows to a table with one row per key, whose ``size`` column holds the key's row count.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are broadcast, so their rows are not shuffled.
    The remaining keys use a regular join, planned from the materialized table's actual size.
    """
    lookup_df = materialize_as_parquet(lookup_df)
    frequent_keys = lookup_df.filter(F.col(size) >= MIN_HOT_ROWS)
    if frequent_keys.isEmpty():
        return rows.join(lookup_df, list(key), how)
    hot_keys = F.broadcast(
        frequent_keys.orderBy(F.desc(size), *key).limit(MAX_HOT_KEYS)
    )
    cold_rows = rows.join(hot_keys, list(key), "left_anti")
    return rows.join(hot_keys, list(key)).unionByName(
        cold_rows.join(lookup_df, list(key), how)
    )


def join_salted(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join with salting when the hot keys are unknown, replicating ``lookup_df`` per salt.

    The salt is derived from the input partition ID, so a retried task assigns the same salts.
    """
    n_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


def join_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table, handling key skew; unmatched rows get nulls.

    ``lookup_df`` must have one row per key and is broadcast if small enough. Otherwise, key
    frequencies are counted first so that rows with hot keys are not shuffled. A stream cannot be
    counted in advance, so all its keys are salted.
    """
    if lookup_df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    if rows.isStreaming:
        return join_salted(rows, lookup_df, key)
    key_counts = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_uses"))
    )
    return join_skewed(
        rows, key_counts.join(lookup_df, key, "left"), [key], "_uses", "left"
    ).drop("_uses")


def semi_join_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join rows to ``keys_df``, returning a DataFrame that can be read without a shuffle.

    A small key set is broadcast. For a larger one, a fixed-size bitmap filter drops most
    non-matching rows before the shuffle. The rest are joined once and written to a scratch table.
    """
    keys_df = materialize_as_parquet(keys_df.select(key).dropna().distinct())
    if keys_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys_df), key, "left_semi")
    # Cast to a common type, since equal keys of different types can hash differently.
    key_hash = F.xxhash64(
        F.col(key).cast(rows.select(key).union(keys_df).schema[0].dataType)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_FILTER_WORDS)).alias(
        "_word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    candidates = (
        rows.select("*", word_index)
        .join(bitmap, "_word")
        .filter(F.col("_bits").bitwiseAND(bit_mask) != 0)
    )
    return materialize_as_parquet(
        candidates.drop("_word", "_bits").join(keys_df, key, "left_semi")
    )


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount_col: str,
    output: str,
    drop_unknown: bool = False,
) -> DataFrame:
    """Add the exchange ``rate`` for each ``currency``, and the converted amount as ``output``.

    Rows whose currency has no rate get nulls, or are dropped if ``drop_unknown`` is set.
    """
    joined_df = df.join(rates, "currency", "inner" if drop_unknown else "left")
    return joined_df.withColumn(output, finite(F.col(amount_col) * F.col("rate")))


def with_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``region_name`` for each row's ``country``, or null if there is no match."""
    return df.join(regions.select("country", "region_name"), "country", "left")
