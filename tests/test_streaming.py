"""Tests that streaming tables converge to the batch result regardless of batching or failures."""

from __future__ import annotations

import json
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tallyhouse.jobs.common import AS_OF
from tallyhouse.jobs.streams import live_tables
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming import runner
from tallyhouse.streaming.ingest import DeduplicatedTable, IngestHistogram
from tallyhouse.streaming.keys import StreamingKeyValueStore
from tallyhouse.streaming.replica import Replica
from tallyhouse.streaming.search_index import StreamingSearchIndex
from tests import keyvalue_model
from tests.support import assert_same_rows, read_rows, collect_rows, utc, write_rows


@pytest.mark.parametrize(
    "job",
    [
        live_tables.stream_ingest_activity,
        live_tables.stream_activity_histogram,
        live_tables.stream_search_index,
        live_tables.stream_replicate_users,
        live_tables.stream_live_keys,
        live_tables.stream_capped_lists,
        live_tables.stream_dedup_changes,
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    original_append = BatchTable.append

    def append_then_fail(table, batch_id, rows):
        stored_df = original_append(table, batch_id, rows)
        if batch_id == 2:
            raise OSError("made-up failure")
        return stored_df

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(BatchTable, "append", append_then_fail)
        job(spark, awkward_dir, batches=4, out_dir=str(tmp_path))
    resumed_df = job(spark, awkward_dir, batches=4, out_dir=str(tmp_path))
    assert_same_rows(resumed_df, job(spark, awkward_dir, batches=1))


@pytest.mark.parametrize("files", [1, 6])
def test_replay_table_batches_evenly_and_copies_only_when_needed(
    spark, tmp_path, files
):
    path = str(tmp_path / "numbers")
    landing_dir = tmp_path / "landing"
    sizes = []
    spark.range(0, 60, numPartitions=files).write.parquet(path)
    stream = runner.replay_table(spark, path, "id bigint", 3, str(landing_dir))
    runner.run_available_now(
        stream, lambda df, _: sizes.append(df.count()), str(tmp_path / "progress")
    )
    assert sizes == [20, 20, 20]
    assert landing_dir.exists() == (files == 1)


def test_processing_time_trigger_makes_new_rows_visible(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = runner.read_parquet_stream(
        spark, str(landing_dir), SCHEMAS["activity_log"], files_per_batch=1
    )
    table = DeduplicatedTable(spark, str(tmp_path / "table"), stream.schema, "log_id")
    query = runner.start(
        stream, table.process, str(tmp_path / "checkpoint"), "200 milliseconds"
    )
    try:
        for count in (10, 30):
            rows = read_rows(awkward_dir, "activity_log")[:count]
            write_rows(tmp_path / "upload", "activity_log", rows)
            (tmp_path / "upload").rename(landing_dir / f"{count}.parquet")
            expected, deadline = (
                len({row["log_id"] for row in rows}),
                time.monotonic() + 60,
            )
            while table.read().count() != expected:
                assert time.monotonic() < deadline and query.isActive
                time.sleep(0.2)
    finally:
        query.stop()


def test_replica_waits_for_commits_and_ignores_stale_changes(spark, tmp_path):
    def make_change(seq, txn, op, age=None):
        row = {"seq": seq, "origin": "a", "txn": txn, "op": op}
        return row | {"table_name": "app_users", "row_id": 1, "new_row": {"age": age}}

    schema = StructType.fromDDL(SCHEMAS["change_log"])
    snapshot_df = spark.createDataFrame(
        [{"user_id": 1, "age": 20}], SCHEMAS["app_users"]
    )
    replica = Replica(str(tmp_path), snapshot_df, "app_users", "user_id", schema)
    steps = [
        ([make_change(1, 1, "update", age=21)], [(20,)], 1),
        ([make_change(2, 1, "commit"), make_change(6, 3, "commit")], [(21,)], 0),
        ([make_change(5, 3, "delete")], [], 0),
        ([make_change(3, 2, "update", age=22), make_change(4, 2, "commit")], [], 0),
    ]
    for batch_id, (rows, expected_ages, expected_pending) in enumerate(steps):
        replica.process(spark.createDataFrame(rows, schema), batch_id)
        assert collect_rows(replica.read().select("age")) == expected_ages
        assert replica.held_back().count() == expected_pending


def test_live_keys_match_model_after_each_in_order_batch(spark, awkward_dir, tmp_path):
    log = sorted(read_rows(awkward_dir, "command_log"), key=lambda row: row["seq"])
    store = StreamingKeyValueStore(spark, str(tmp_path))
    for batch_id, end in enumerate(range(700, len(log) + 700, 700)):
        store.process(
            spark.createDataFrame(log[end - 700 : end], SCHEMAS["command_log"]),
            batch_id,
        )
        assert_same_rows(
            store.read(AS_OF), keyvalue_model.StringStoreModel(log[:end]).live(AS_OF)
        )


def test_row_is_late_only_after_grace_period(spark, tmp_path):
    hour = timedelta(hours=1)
    arrival_times = [utc(2026, 1, 1, 2), utc(2026, 1, 1, 2, 0, 0, 1)]
    events_df = spark.createDataFrame(
        [
            (row_id, utc(2026, 1, 1, 0, 30), received_at, 5)
            for row_id, received_at in enumerate(arrival_times)
        ],
        "id bigint, ts timestamp, received_at timestamp, points int",
    )
    histogram = IngestHistogram(
        spark,
        str(tmp_path),
        events_df.schema,
        id_column="id",
        keys=[],
        measure="points",
        width=hour,
        grace=hour,
    )
    for batch_id in range(2):
        histogram.process(events_df, batch_id)
    assert_same_rows(histogram.read(), [(utc(2026, 1, 1), 1, 5)])
    assert histogram.late_count() == 1


def test_history_read_per_batch_is_bounded(spark, tmp_path, monkeypatch):
    num_batches = 20
    read_counts = defaultdict(list)
    original_read_batches = BatchTable.read_batches

    def spy_read_batches(table, batch_ids):
        read_counts[table.path.removeprefix(f"{tmp_path}/")].append(len(batch_ids))
        return original_read_batches(table, batch_ids)

    def process_batches(name, handler, make_batch):
        for n in range(num_batches):
            write_rows(path := tmp_path / f"{name}-{n}", name, make_batch(n))
            handler(spark.read.schema(SCHEMAS[name]).parquet(str(path)), n)

    def make_batch_with_duplicate_id(n):
        return [{"log_id": log_id} for log_id in range(max(10 * n - 1, 0), 10 * n + 10)]

    def make_batch_with_late_or_missing_commit(n):
        change = {
            "table_name": "app_users",
            "op": "insert",
            "row_id": n,
            "seq": 2 * n,
            "txn": n,
        }
        commit = {"op": "commit", "seq": 2 * n + 1, "txn": n - 1}
        return [
            row | {"origin": "a"} for row in ([change, commit] if n > 1 else [change])
        ]

    def make_batch_with_late_increment(n):
        increment = {"ts": AS_OF, "cmd": "INCR", "cache_key": "hot", "args": []}
        return [
            increment | {"seq": 100 * n + offset}
            for offset in (-95, *range(0, 100, 10))
        ]

    def get_schema(name):
        return StructType.fromDDL(SCHEMAS[name])

    monkeypatch.setattr(BatchTable, "read_batches", spy_read_batches)
    users_df = spark.createDataFrame([], SCHEMAS["app_users"])
    table = DeduplicatedTable(
        spark, f"{tmp_path}/ids", get_schema("activity_log"), "log_id"
    )
    replica = Replica(
        f"{tmp_path}/replica",
        users_df,
        "app_users",
        "user_id",
        get_schema("change_log"),
    )
    store = StreamingKeyValueStore(spark, f"{tmp_path}/keys")
    feeds = [
        ("activity_log", table.process, make_batch_with_duplicate_id),
        ("change_log", replica.process, make_batch_with_late_or_missing_commit),
        ("command_log", store.process, make_batch_with_late_increment),
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(process_batches, *zip(*feeds)))

    for table_path in ("ids", "replica/commits", "replica/waiting", "keys/journal"):
        assert (
            len(read_counts[table_path]) >= num_batches - 1
            and max(read_counts[table_path]) <= 2
        )
    assert table.read().count() == 10 * num_batches
    assert_same_rows(replica.held_back().select("txn"), [(0,), (num_batches - 1,)])
    assert replica.read().count() == num_batches - 2
    assert_same_rows(store.read(AS_OF), [("hot", str(11 * num_batches), None)])


def test_late_command_older_than_retained_snapshots_is_applied_in_order(
    spark, tmp_path
):
    commands = [
        (10, "INCR", []),
        (30, "INCR", []),
        (40, "INCR", []),
        (20, "SET", ["7"]),
    ]
    store = StreamingKeyValueStore(spark, str(tmp_path), snapshots=2)
    for batch_id, (seq, cmd, args) in enumerate(commands):
        row = {"seq": seq, "ts": AS_OF, "cmd": cmd, "cache_key": "k", "args": args}
        store.process(spark.createDataFrame([row], SCHEMAS["command_log"]), batch_id)
    assert_same_rows(store.read(AS_OF), [("k", "9", None)])


def test_compaction_drops_postings_of_replaced_documents(spark, tmp_path):
    index = StreamingSearchIndex(spark, str(tmp_path), "description", compact_every=3)
    for n, (doc_id, word) in enumerate([("p", "old"), ("p", "new"), ("q", "other")]):
        body = f"{json.dumps({'index': {'_id': doc_id}})}\n{json.dumps({'description': word})}"
        row = {
            "file_id": n,
            "received_at": AS_OF,
            "kind": "bulk",
            "dataset": "d",
            "body": body,
        }
        index.process(spark.createDataFrame([row], SCHEMAS["raw_files"]), n)
    compacted_df = spark.read.parquet(str(tmp_path / "postings" / "bases"))
    assert_same_rows(compacted_df.select("term"), [("new",), ("other",)])
    assert_same_rows(
        index.term_statistics(), [("d", "new", 1, 1), ("d", "other", 1, 1)]
    )
