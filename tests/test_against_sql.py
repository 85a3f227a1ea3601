"""Compare each job that has a reference SQL query against it on realistic, edge-case, dirty and empty tables."""

from __future__ import annotations

import importlib

import pytest

from spinledger.jobs import JOBS, JOBS_BY_SUBJECT
from tests.comparison import assert_matches_sql

SQL_BY_JOB = {
    job.__name__: getattr(
        importlib.import_module(f"spinledger.plans.{subject}.sql"),
        job.__name__.upper(),
        None,
    )
    for subject, jobs in JOBS_BY_SUBJECT.items()
    if subject != "models"
    for job in jobs
}
JOBS_WITH_SQL = sorted(name for name, query in SQL_BY_JOB.items() if query)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data_dir", ["small", "odd", "dirty"], indirect=True)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_BY_JOB[name], data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, SQL_BY_JOB[name], empty_dir)
    else:
        assert result.collect() == []
