"""Splitting a stored table into batches for an incremental job, as in a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into similarly sized batches, deterministically by a hash of their content."""
    batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
    return [df.filter(batch_id == i) for i in range(n_batches)]
