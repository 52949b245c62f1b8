"""Test that every job with equivalent SQL returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

from functools import partial

import pytest

from tallyhouse.jobs.catalog import get_all_jobs, load_equivalent_sql
from tests.plan_summary import PlanSummary
from tests.support import (
    LARGE_SCALE_SETTINGS,
    NON_UTC_SETTINGS,
    assert_same_rows,
    collect_rows,
    run_concurrently,
    run_sql,
    settings,
)

JOBS = {name: job for name, job in get_all_jobs().items() if load_equivalent_sql(job)}


def run_job(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    return result_df, collect_rows(result_df)


def assert_matches_sql(job_output, data_dir, name):
    result_df, rows = job_output
    columns, expected = run_sql(load_equivalent_sql(JOBS[name]), data_dir)
    assert expected, "the tables give this job nothing to return"
    assert result_df.columns == columns
    assert not PlanSummary.of(result_df).has_pairwise_join
    assert_same_rows(rows, expected)


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_concurrently(request, partial(run_job, spark, sample_dir))


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with settings(spark, LARGE_SCALE_SETTINGS | NON_UTC_SETTINGS):
        return run_concurrently(request, partial(run_job, spark, awkward_dir))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_tables(sample_runs, sample_dir, name):
    assert_matches_sql(sample_runs[name].result(), sample_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_with_large_scale_settings(
    awkward_runs, awkward_dir, name
):
    assert_matches_sql(awkward_runs[name].result(), awkward_dir, name)
