"""Test that each job with an SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from foresift.equivalent_sql import load_statements
from foresift.jobs import get_all_jobs
from tests.support import assert_rows_equal, run_sql

JOBS = get_all_jobs()
SQL_STATEMENTS = load_statements("foresift.plans", "foresift.streaming")


@pytest.mark.parametrize("name", sorted(JOBS.keys() & SQL_STATEMENTS.keys()))
def test_job_matches_equivalent_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(result, expected)
