"""CLI tests for the training-data jobs."""

from __future__ import annotations

import pyarrow.parquet as pq

from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS
from tests.support import read_rows


def test_list_prints_all_jobs(capsys):
    main(["list"], JOBS)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )


def test_run_writes_job_result(spark, sample_dir, tmp_path):
    main(
        ["run", "formatted_chats", sample_dir, "--result", str(tmp_path / "chats")],
        JOBS,
    )
    texts = pq.read_table(tmp_path / "chats")["text"].to_pylist()
    turns = read_rows(sample_dir, "conversations")
    assert sum(text.count("<turn>") for text in texts) == len(turns)
