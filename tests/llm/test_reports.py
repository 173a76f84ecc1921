"""Tests that each corpus report with a SQL equivalent matches DuckDB's result on the same tables."""

import duckdb
import pytest

from foresift.equivalent_sql import load_statements
from foresift.llm import reports
from tests.support import assert_rows_equal

SQL_STATEMENTS = load_statements("foresift.llm")


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_equivalent_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_STATEMENTS[name]).to_arrow_table()
    result = getattr(reports, name)(spark, sample_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(result, expected)
