"""Test that every job with an SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from fitloom.plans.catalog import get_table_jobs
from tests.support import assert_matches_sql, sql_file

JOBS_WITH_SQL = {
    name: job for name, job in get_table_jobs().items() if sql_file(job).exists()
}


@pytest.fixture(scope="module")
def runs(start_jobs, odd_dir):
    return start_jobs(odd_dir, *JOBS_WITH_SQL.values())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(runs, name):
    assert_matches_sql(runs, JOBS_WITH_SQL[name])
