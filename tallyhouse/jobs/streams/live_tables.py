"""Backfill the live tables from stored logs.

Each job replays its log as a checkpointed stream of micro-batches and returns the final table.
To ingest new files as they arrive, use ``runner.read_parquet_stream`` with the same classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions import json_values as js
from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir, publish_report
from tallyhouse.sources.tables import load_table, table_path
from tallyhouse.streaming.ingest import DeduplicatedTable, IngestHistogram
from tallyhouse.streaming.keys import CappedLists, StreamingKeyValueStore
from tallyhouse.streaming.replica import Replica
from tallyhouse.streaming.runner import run_available_now, replay_table
from tallyhouse.streaming.search_index import StreamingSearchIndex

DEFAULT_BATCH_COUNT = 3


@job
def stream_ingest_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest each activity exactly once, parsing its JSON details into typed columns."""
    out_dir = resolve_output_dir(spark, out_dir, "activity-ingest")
    columns = ["log_id", "user_id", "activity_type", "ts", "details"]
    stream = _replay_as_stream(
        spark, data_dir, "activity_log", batches, out_dir, columns
    )
    path = f"{out_dir}/activity"
    table = DeduplicatedTable(
        spark, path, stream.schema, "log_id", prepare=_with_typed_details
    )
    run_available_now(stream, table.process, f"{out_dir}/checkpoint")
    return table.read()


def _with_typed_details(activities: DataFrame) -> DataFrame:
    js.allow_duplicate_json_keys(activities.sparkSession)
    typed_columns = {
        "ip": js.as_string(js.member("details", "ip")),
        "device": js.as_string(js.member("details", "device")),
        "amount": js.as_number(js.member("details", "amount"), "decimal(12,2)"),
    }
    parsed = activities.withColumn("details", js.parse_object("details"))
    return parsed.withColumns(typed_columns).drop("details")


@job
def stream_activity_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate activity counts and points by hour and type, dropping rows over an hour late.

    The late row count is written to ``report``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "activity-histogram")
    columns = ["log_id", "ts", "received_at", "activity_type", "points"]
    stream = _replay_as_stream(
        spark, data_dir, "activity_log", batches, out_dir, columns
    )
    histogram = IngestHistogram(
        spark,
        f"{out_dir}/histogram",
        stream.schema,
        id_column="log_id",
        keys=["activity_type"],
        measure="points",
        width=timedelta(hours=1),
        grace=timedelta(hours=1),
    )
    run_available_now(stream, histogram.process, f"{out_dir}/checkpoint")
    publish_report(spark, out_dir, late_rows=histogram.late_count())
    return histogram.read().toDF(
        "window_start", "activity_type", "event_count", "total_points"
    )


@job
def stream_search_index(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Index the descriptions of incoming documents, and return the current term statistics."""
    out_dir = resolve_output_dir(spark, out_dir, "live-index")
    files = _replay_as_stream(spark, data_dir, "raw_files", batches, out_dir).filter(
        col("kind") == "bulk"
    )
    index = StreamingSearchIndex(spark, f"{out_dir}/index", field="description")
    run_available_now(files, index.process, f"{out_dir}/checkpoint")
    return index.term_statistics()


@job
def stream_replicate_users(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a replica of the user table, applying each change once its commit has arrived."""
    out_dir = resolve_output_dir(spark, out_dir, "user-replica")
    stream = _replay_as_stream(spark, data_dir, "change_log", batches, out_dir)
    users = load_table(spark, data_dir, "app_users")
    replica = Replica(
        f"{out_dir}/replica", users, "app_users", "user_id", stream.schema
    )
    run_available_now(stream, replica.process, f"{out_dir}/checkpoint")
    return replica.read()


@job
def stream_live_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain string values, counters, quotas and locks; return keys unexpired at ``as_of``."""
    out_dir = resolve_output_dir(spark, out_dir, "live-keys")
    stream = _replay_as_stream(spark, data_dir, "command_log", batches, out_dir)
    store = StreamingKeyValueStore(spark, f"{out_dir}/keys")
    run_available_now(stream, store.process, f"{out_dir}/checkpoint")
    return store.read(as_of)


@job
def stream_capped_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Retain the last ``size`` items pushed to each key, e.g. for recent notifications."""
    out_dir = resolve_output_dir(spark, out_dir, "capped-lists")
    stream = _replay_as_stream(spark, data_dir, "command_log", batches, out_dir)
    lists = CappedLists(spark, f"{out_dir}/lists", size)
    run_available_now(stream, lists.process, f"{out_dir}/checkpoint")
    return lists.read()


@job
def stream_dedup_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a change stream, dropping redelivered rows no matter how late they arrive.

    Duplicates are detected against the output table, so executors hold no state.
    """
    out_dir = resolve_output_dir(spark, out_dir, "deduplicated-changes")
    stream = _replay_as_stream(spark, data_dir, "change_log", batches, out_dir)
    table = DeduplicatedTable(spark, f"{out_dir}/change_log", stream.schema, "seq")
    run_available_now(stream, table.process, f"{out_dir}/checkpoint")
    return table.read()


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int,
    out_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    schema = load_table(spark, data_dir, table_name).select(*columns).schema
    return replay_table(
        spark, table_path(data_dir, table_name), schema, batches, f"{out_dir}/landing"
    )
