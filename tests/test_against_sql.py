"""Tests that every job with a reference SQL query returns the same results as that query."""

import pytest

from millage.jobs import find_jobs
from millage.operators import tasks
from millage.plain_sql import has_plain_sql
from tests.support import assert_matches_sql, physical_plan

JOBS = {name: job for name, job in find_jobs().items() if has_plain_sql(name)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    assert "CartesianProduct" not in physical_plan(result)
    assert "NestedLoopJoin" not in physical_plan(result)
    assert_matches_sql(result, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "address_to_bill",
        "nearest_comparables",
        "nearest_property",
        "viewport_summary",
        "low_rate_clusters",
    ],
)
def test_job_matches_sql_on_edge_case_data_with_many_partitions(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(tasks, "_MIN_ROWS_PER_TASK", 20)
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(spark, sample_dirs, name):
    data_dir = str(sample_dirs / "sf0.001")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)
