"""Reconstruct current and historical states of the user table from its snapshot and change log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.changes import history, log
from tallyhouse.changes.conflicts import find_conflicts
from tallyhouse.changes.read_view import ReadView
from tallyhouse.changes.replay import apply_changes, undo_changes
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.operators.comparison import diff_tables
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table

USERS_TABLE = "app_users"
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


@job
def apply_change_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply all logged changes to the user table, including uncommitted ones."""
    out_dir = resolve_output_dir(spark, out_dir, "current-users")
    change_log = load_table(spark, data_dir, "change_log")
    publish(log.find_invalid_rows(change_log), f"{out_dir}/unusable_changes")
    return publish(_load_current_users(spark, data_dir), f"{out_dir}/{USERS_TABLE}")


@job
def recover_to_point_in_time(
    spark: SparkSession,
    data_dir: str,
    *,
    target: datetime = NEW_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore the user table by replaying the transactions committed by ``target``.

    Transactions still open at that time are written to ``open_transactions``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "recovered-users")
    change_log = load_table(spark, data_dir, "change_log")
    publish(log.open_transactions(change_log, target), f"{out_dir}/open_transactions")
    commits = log.commits(change_log, until=target)
    committed_changes = log.filter_committed_changes(
        _load_user_changes(spark, data_dir), commits
    )
    recovered = apply_changes(
        load_table(spark, data_dir, USERS_TABLE), committed_changes, "user_id"
    )
    return publish(recovered, f"{out_dir}/{USERS_TABLE}")


@job
def users_in_read_view(
    spark: SparkSession,
    data_dir: str,
    *,
    opened_at: datetime = NEW_YEAR,
    reader: str | None = None,
) -> DataFrame:
    """Return the user table as seen from a repeatable-read view opened at ``opened_at``.

    The reading transaction sees changes committed by then, plus all of its own. ``reader``
    identifies it as ``origin:txn`` and defaults to the oldest transaction open at the time, if any.
    """
    change_log = load_table(spark, data_dir, "change_log")
    if reader:
        origin, _, txn = reader.rpartition(":")
        reader_txn = origin, int(txn)
    else:
        open_txns = log.open_transactions(change_log, opened_at).orderBy(
            "began_at", *log.TRANSACTION_KEY
        )
        reader_txn = open_txns.select(*log.TRANSACTION_KEY).first()
    view = ReadView.opened_at(change_log, opened_at, reader_txn)
    visible_changes = view.visible(_load_user_changes(spark, data_dir))
    return apply_changes(
        load_table(spark, data_dir, USERS_TABLE), visible_changes, "user_id"
    )


@job
def revert_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: datetime = NEW_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Roll the current user table back to ``target`` using the before-images of later changes."""
    later_changes = _load_user_changes(spark, data_dir).filter(col("ts") > target)
    reverted = undo_changes(
        _load_current_users(spark, data_dir), later_changes, "user_id"
    )
    return publish(
        reverted,
        f"{resolve_output_dir(spark, out_dir, 'reverted-users')}/{USERS_TABLE}",
    )


@job
def diff_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff between the user table's snapshot and its current state."""
    current = _load_current_users(spark, data_dir).drop("last_seq")
    snapshot = load_table(spark, data_dir, USERS_TABLE).select(current.columns)
    return diff_tables(snapshot, current, ["user_id"])


@job
def user_version_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user, with validity ranges by log position and time."""
    users = load_table(spark, data_dir, USERS_TABLE)
    changes = history.prepend_snapshot(
        _load_user_changes(spark, data_dir), users, USERS_TABLE, "user_id"
    )
    versions = history.build_version_history(changes).select(
        col("row_id").alias("user_id"),
        "version_no",
        "new_row.*",
        "valid_from_seq",
        "valid_to_seq",
        "valid_from",
        "valid_to",
    )
    return publish(
        versions, f"{resolve_output_dir(spark, out_dir, 'user-history')}/user_history"
    )


@job
def orders_with_visible_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its user's committed status and country as of the order time."""
    commits = log.commits(load_table(spark, data_dir, "change_log"))
    orders = load_table(spark, data_dir, "shop_orders")
    enriched_orders = history.with_visible_row(
        readers=orders.select("order_id", "user_id", "order_date"),
        read_at="order_date",
        snapshot=load_table(spark, data_dir, USERS_TABLE),
        committed=log.filter_committed_changes(
            _load_user_changes(spark, data_dir), commits
        ),
        key="user_id",
        columns=["status", "country_code"],
    )
    user_exists = col("visible").isNotNull().alias("user_exists")
    return enriched_orders.select(
        "order_id", "user_id", "version_seq", user_exists, "visible.*"
    )


@job
def replication_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that conflict with their target row, indicating where a replica would drift."""
    users = load_table(spark, data_dir, USERS_TABLE)
    return find_conflicts(users, _load_user_changes(spark, data_dir), "user_id")


def _load_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return log.filter_row_changes(
        load_table(spark, data_dir, "change_log"), USERS_TABLE
    )


def _load_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = load_table(spark, data_dir, USERS_TABLE)
    return apply_changes(users, _load_user_changes(spark, data_dir), "user_id")
