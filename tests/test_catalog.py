"""Tests for the job catalog and its CLI."""

from __future__ import annotations

import inspect

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.catalog import get_all_jobs
from tallyhouse.sources.tables import SCHEMAS
from tests.support import run_concurrently, write_tables

# These jobs return one row per predefined range or column, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"price_range_buckets": 6, "column_selectivity": 8}


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    return run_concurrently(
        request, lambda name: get_all_jobs()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_handles_empty_tables(empty_runs, name):
    assert len(empty_runs[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_jobs_have_docstrings_and_require_only_spark_and_data_dir():
    for job in get_all_jobs().values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert inspect.getdoc(job)


def test_cli_lists_and_describes_jobs(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_jobs())
    main(["describe", "user_view_timelines"])
    assert "--set size=20" in capsys.readouterr().out


def test_cli_runs_job_with_parameters(spark, sample_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        ["run", "wait_profile", sample_dir, "--set", "size=2", "--result", result_path]
    )
    assert spark.read.parquet(result_path).count() == 2


def test_cli_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "wait_profile", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
