"""Filter, validate, merge and compact change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.dates import SECOND_US, micros_between
from tallyhouse.functions.logic import all_of
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.plans.lineage import materialize

TRANSACTION_KEY = ("origin", "txn")
ROW_KEY = ("table_name", "row_id")


def _is_row_change() -> Column:
    return col("op").isin("insert", "update", "delete") & all_of(
        col(name).isNotNull() for name in ROW_KEY
    )


def get_image_columns(log: DataFrame) -> list[str]:
    """Return the column names in the log's row images."""
    return log.schema["new_row"].dataType.fieldNames()


def filter_row_changes(log: DataFrame, *tables: str) -> DataFrame:
    """Return inserts, updates and deletes for ``tables`` (default: all), without deduplicating."""
    changes = log.filter(_is_row_change())
    return changes.filter(col("table_name").isin(*tables)) if tables else changes


def find_invalid_rows(log: DataFrame) -> DataFrame:
    """Return rows that are neither commits nor valid changes, with their rejection ``reason``."""
    reason = (
        when(~col("op").isin("insert", "update", "delete"), "unknown_op")
        .when(col("row_id").isNull(), "no_row_id")
        .otherwise("no_table")
    )
    return log.filter((col("op") != "commit") & ~_is_row_change()).withColumn(
        "reason", reason
    )


def commits(log: DataFrame, until: datetime | None = None) -> DataFrame:
    """Return committed transactions with ``committed_at``, up to ``until`` (inclusive) if given."""
    commit_rows = log.filter(col("op") == "commit")
    if until is not None:
        commit_rows = commit_rows.filter(col("ts") <= until)
    return commit_rows.groupBy(*TRANSACTION_KEY).agg(F.min("ts").alias("committed_at"))


def filter_committed_changes(
    changes: DataFrame, committed_txns: DataFrame
) -> DataFrame:
    """Return the ``changes`` that belong to ``committed_txns``, with the columns of both inputs."""
    return salted_join(changes, committed_txns, TRANSACTION_KEY, spread_by="seq")


def compute_transaction_spans(log: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize each transaction started by ``as_of``, ignoring later log rows.

    Returns ``began_at``, ``committed_at`` (null if still open), ``change_count`` and
    ``open_seconds``, measured up to the commit, or to ``as_of`` if still open.
    """
    is_commit = col("op") == "commit"
    duration_us = micros_between("began_at", coalesce("committed_at", lit(as_of)))
    return (
        log.filter(col("ts") <= as_of)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("ts").alias("began_at"),
            F.min(when(is_commit, col("ts"))).alias("committed_at"),
            count_distinct(when(~is_commit, col("seq"))).alias("change_count"),
        )
        .withColumn("open_seconds", duration_us / SECOND_US)
    )


def open_transactions(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return transactions started but not committed by ``as_of``, with their ``began_at``."""
    open_txns = compute_transaction_spans(log, as_of).filter(
        col("committed_at").isNull()
    )
    return open_txns.select(*TRANSACTION_KEY, "began_at")


def merge_change_feeds(changes: DataFrame) -> DataFrame:
    """Merge and deduplicate the feeds of all origins, adding a time-ordered ``position``."""
    deduplicated = materialize(changes.distinct())
    return with_windows(
        deduplicated, [], ["ts", "origin", "seq"], position=row_number()
    )


def compact(changes: DataFrame) -> DataFrame:
    """Compact each row's changes into at most one change with the same net effect."""
    aggregated = (
        changes.select(*ROW_KEY, "seq", "op", "old_row", "new_row")
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(
            min_by(struct("op", "old_row"), "seq").alias("first"),
            max_by(struct("op", "new_row"), "seq").alias("last"),
            F.max("seq").alias("last_seq"),
            count("*").alias("change_count"),
        )
    )
    existed_before = col("first.op") != "insert"
    exists_after = col("last.op") != "delete"
    old_row = col("first.old_row")
    new_row = col("last.new_row")
    is_unchanged = all_of(
        old_row[name].eqNullSafe(new_row[name]) for name in get_image_columns(changes)
    )
    net_op = (
        when(existed_before & exists_after, when(~is_unchanged, "update"))
        .when(exists_after, "insert")
        .when(existed_before, "delete")
    )
    return aggregated.filter(net_op.isNotNull()).select(
        *ROW_KEY,
        net_op.alias("op"),
        when(existed_before, old_row).alias("old_row"),
        when(exists_after, new_row).alias("new_row"),
        "last_seq",
        "change_count",
    )
