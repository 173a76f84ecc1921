"""Test helpers for reading tables without Spark and comparing rows regardless of order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from foresift.sources.schemas import SCHEMAS


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_word_list(data_dir: str, list_name: str) -> set[str]:
    return {
        row["entry"]
        for row in read_table_rows(data_dir, "word_lists")
        if row["list_name"] == list_name
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(statement).to_arrow_table()


def to_row_tuples(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(map(_normalize_value, row)) for row in table]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    rounded = [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]
    return repr(exact), rounded


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        is_close = math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same rows in any order, with an absolute float tolerance."""
    actual_rows, expected_rows = (
        sorted(to_row_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not _values_match(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df: DataFrame) -> list[int]:
    return df.rdd.glom().map(len).collect()
