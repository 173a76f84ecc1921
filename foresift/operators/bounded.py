"""Helpers to broadcast, collect and create small tables, such as models and category levels."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Return all rows if there are at most ``max_rows``, and None otherwise."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating beyond ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return rows


def local_table(
    spark: SparkSession, data: pd.DataFrame | list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and is scanned without Python workers.

    ``data`` is a list of rows or a pandas DataFrame with the schema's columns. NaN becomes null.
    """
    struct_type = StructType.fromDDL(schema)
    pdf = pd.DataFrame(data, columns=struct_type.names)
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), struct_type
    )
