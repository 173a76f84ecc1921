"""Exact-size samples, holdout splits and cross-validation folds.

Randomness comes from a seeded hash of the row key, so the same seed selects the same rows
regardless of input order, partitioning or task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.operators.ranking import with_row_number

SAMPLE_HASH_BITS = 60
RADIX_BITS = 12
MAX_SORTED_ROWS = 100_000


def sampling_hash(key: str, seed: int) -> Column:
    """Return a deterministic, uniformly distributed ``SAMPLE_HASH_BITS``-bit hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - SAMPLE_HASH_BITS)


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 1) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer.

    Selects the rows with the lowest hashes. A radix select on hash prefixes finds the cutoff, so
    only the few rows in the boundary bucket are sorted and no others are shuffled.
    """
    key_hash = sampling_hash(key, seed)
    boundary, n_remaining = 0, n
    for shift in reversed(range(0, SAMPLE_HASH_BITS, RADIX_BITS)):
        prefix = F.shiftright(key_hash, shift)
        candidates = df.filter(F.shiftright(prefix, RADIX_BITS) == boundary)
        for boundary, bucket_size in sorted(
            candidates.groupBy(prefix).count().collect()
        ):
            if n_remaining <= bucket_size:
                break
            n_remaining -= bucket_size
        else:
            return df
        if bucket_size <= MAX_SORTED_ROWS:
            break
    boundary_df = (
        df.filter(prefix == boundary).orderBy(key_hash, key).limit(n_remaining)
    )
    return df.filter(prefix < boundary).unionByName(boundary_df)


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = 1
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounding the row count half to even."""
    return sample_rows(df, key, round(df.count() * Fraction(str(fraction))), seed)


def ordered_split(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Add ``row_no`` in key order, and ``role``: "fit" for the leading fraction, then "holdout"."""
    n_fit = math.floor(df.count() * Fraction(str(fraction)))
    role = F.when(F.col("row_no") <= n_fit, "fit").otherwise("holdout")
    return with_row_number(df, [key]).withColumn("role", role)


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 5, seed: int = 1
) -> DataFrame:
    """Add a random ``fold`` from 1 to ``k``; within a label, fold sizes differ by at most one."""
    hashed_df = df.withColumn("_draw", sampling_hash(key, seed))
    numbered_df = with_row_number(hashed_df, ["_draw", key], by=[label], name="fold")
    return numbered_df.withColumn(
        "fold", ((F.col("fold") - 1) % k + 1).cast("int")
    ).drop("_draw")
