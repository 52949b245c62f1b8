"""Apply a change log to a table, or roll it back.

The table must have the ``key`` column (``row_id`` in the log) and the row image columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from tallyhouse.changes.log import get_image_columns
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each row's latest change by ``seq``, keeping deletes to supersede older changes."""
    projected = changes.select("row_id", "seq", "op", "new_row")
    return first_per_group(projected, ["row_id"], [desc("seq")])


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply ``changes`` to ``table``, recording each row's latest ``seq``, if any, in ``last_seq``."""
    latest_changes = deciding_changes(changes).withColumnRenamed("row_id", key)
    upserts = latest_changes.filter(col("op") != "delete").select(
        key, "new_row.*", col("seq").alias("last_seq")
    )
    unchanged = table.select(key, *get_image_columns(changes)).join(
        latest_changes, key, "left_anti"
    )
    return union_all([upserts, unchanged])


def undo_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Roll back ``changes`` using before-images, with a per-row count in ``undone_changes``."""
    earliest_changes = (
        changes.select(col("row_id").alias(key), "seq", "op", "old_row")
        .distinct()
        .groupBy(key)
        .agg(
            min_by(struct("op", "old_row"), "seq").alias("first"),
            count("*").alias("undone_changes"),
        )
    )
    restored = earliest_changes.filter(col("first.op") != "insert").select(
        key, "first.old_row.*", "undone_changes"
    )
    unchanged = table.select(key, *get_image_columns(changes)).join(
        earliest_changes, key, "left_anti"
    )
    return union_all([restored, unchanged]).fillna(0, ["undone_changes"])
