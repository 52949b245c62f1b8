"""Compact, merge and audit the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyhouse.changes import history, log
from tallyhouse.changes.transactions import find_runs_and_gaps, span_length
from tallyhouse.jobs.changes.user_table import NEW_YEAR, USERS_TABLE
from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.layout import publish_sorted
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table


@job
def purge_dead_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: datetime = NEW_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Retain only the row versions visible to reads at or after ``horizon``.

    Counts of retained and removed versions per table are written to ``report``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "purged-versions")
    changes = log.filter_row_changes(load_table(spark, data_dir, "change_log"))
    versions = materialize(history.build_version_history(changes))
    obsolete = history.is_obsolete_version(horizon)
    report = versions.groupBy("table_name").agg(
        count_if(~obsolete).alias("kept_versions"),
        count_if(obsolete).alias("removed_versions"),
    )
    publish(report, f"{out_dir}/report")
    return publish(versions.filter(~obsolete), f"{out_dir}/versions").select(
        col("valid_from_seq").alias("seq"),
        "table_name",
        "row_id",
        "valid_from",
        "valid_to",
    )


@job
def compact_change_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted log with the same net effect and at most one change per row."""
    compacted = log.compact(
        log.filter_row_changes(load_table(spark, data_dir, "change_log"))
    )
    return publish(
        compacted, f"{resolve_output_dir(spark, out_dir, 'compacted-log')}/change_log"
    )


@job
def consolidate_change_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = USERS_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge a table's changes from all origins into one feed and write it sorted by position."""
    feed = log.merge_change_feeds(
        log.filter_row_changes(load_table(spark, data_dir, "change_log"), table)
    )
    path = f"{resolve_output_dir(spark, out_dir, 'consolidated-feed')}/feed"
    published = publish_sorted(feed, path, ["position"])
    return published.select("seq", "position", "origin", "txn", "ts", "op", "row_id")


@job
def transaction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of transaction numbers per origin and the gaps between them."""
    ranges = find_runs_and_gaps(load_table(spark, data_dir, "change_log"))
    return ranges.withColumn("txn_count", span_length())


@job
def long_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds_above: int = 60,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return long-running transactions, which prevent old row versions from being purged."""
    spans = log.compute_transaction_spans(
        load_table(spark, data_dir, "change_log"), as_of
    )
    return spans.filter(col("open_seconds") > seconds_above)
