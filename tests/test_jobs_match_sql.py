"""Test that each job with a reference SQL query matches DuckDB's result for that query."""

import inspect

import pytest

from edgewise.jobs.catalog import table_jobs
from tests.helpers import assert_same_rows, connect_duckdb

SQL_BY_JOB = {
    job: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in table_jobs().items()
}
JOBS = [
    pytest.param(job, sql, id=job.__name__) for job, sql in SQL_BY_JOB.items() if sql
]


def assert_job_matches_sql(spark, data_dir, job, sql):
    result = job(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_sql_on_edge_cases_with_salted_joins(spark, salted, odd_dir, job, sql):
    assert_job_matches_sql(spark, odd_dir, job, sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_job_matches_sql(spark, sample_dir, job, sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_job_matches_sql(spark, empty_dir, job, sql)
