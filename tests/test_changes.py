"""Tests for the invariants of change-log operators, given a consistent log."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tallyhouse.changes import history, log
from tallyhouse.changes.read_view import ReadView
from tallyhouse.changes.replay import apply_changes, undo_changes
from tallyhouse.changes.transactions import find_runs_and_gaps
from tests.support import assert_same_rows, collect_rows, utc

LOG_SCHEMA = """
    seq bigint, origin string, txn bigint, ts timestamp, table_name string, op string,
    row_id bigint, old_row struct<balance: int>, new_row struct<balance: int>"""
START = utc(2026, 1, 1)
INITIAL_STATE = dict.fromkeys(range(10), 0)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(INITIAL_STATE.items(), "id bigint, balance int")


@pytest.fixture(scope="module")
def changes(spark):
    rng = random.Random(3)
    state = {k: (v,) for k, v in INITIAL_STATE.items()}
    rows = []
    for seq in range(120):
        row_id = rng.randrange(16)
        old_row = state.pop(row_id, None)
        op = rng.choice(["update", "delete"]) if old_row else "insert"
        if op != "delete":
            state[row_id] = (rng.choice([None, 0, 1]),)
        ts = START + timedelta(hours=seq)
        rows.append(
            (seq, "a", seq, ts, "accounts", op, row_id, old_row, state.get(row_id))
        )
    return spark.createDataFrame(rows + rows[::7], LOG_SCHEMA)


def applied(snapshot_df, changes_df):
    return apply_changes(snapshot_df, changes_df, "id").drop("last_seq")


def test_apply_changes_is_idempotent(table, changes):
    updated_df = applied(table, changes)
    assert_same_rows(applied(updated_df, changes), updated_df)


def test_undo_changes_restores_initial_state(table, changes):
    restored_df = undo_changes(applied(table, changes), changes, "id")
    assert_same_rows(restored_df.drop("undone_changes"), INITIAL_STATE.items())


def test_log_compaction_preserves_final_state(table, changes):
    compacted_df = log.compact(changes).withColumnRenamed("last_seq", "seq")
    assert_same_rows(applied(table, compacted_df), applied(table, changes))


def test_purge_preserves_as_of_reads_at_or_after_cutoff(table, changes):
    versions_df = history.build_version_history(
        history.prepend_snapshot(changes, table, "accounts", "id")
    )
    cutoff = START + timedelta(hours=60)
    retained_df = versions_df.filter(~history.is_obsolete_version(cutoff))
    assert retained_df.count() < versions_df.count()
    for as_of in (cutoff, cutoff + timedelta(hours=25, minutes=30)):
        snapshot_df = history.read_as_of(retained_df, as_of).select(
            "row_id", "new_row.balance"
        )
        assert_same_rows(
            snapshot_df, applied(table, changes.filter(col("ts") <= as_of))
        )


def test_read_view_hides_in_flight_and_later_transactions_except_its_own(spark):
    changes_df = spark.createDataFrame(
        [(n, "a", n) for n in (5, 6, 7, 8)], ["seq", "origin", "txn"]
    )
    view = ReadView(
        limits=spark.createDataFrame([("a", 7)], ["origin", "highest_txn"]),
        in_flight=spark.createDataFrame([("a", 6)], ["origin", "txn"]),
    )
    assert_same_rows(view.visible(changes_df).select("txn"), [(5,), (7,)])
    assert replace(view, own=("a", 6)).visible(changes_df).count() == 3


def test_find_runs_and_gaps_handles_max_bigint(spark):
    max_bigint = 2**63 - 1
    txns_df = spark.createDataFrame(
        [("a", n) for n in (1, 2, 2, max_bigint)], ["origin", "txn"]
    )
    assert sorted(collect_rows(find_runs_and_gaps(txns_df).drop("origin"))) == [
        (1, 2, "run"),
        (3, max_bigint - 1, "gap"),
        (max_bigint, max_bigint, "run"),
    ]
