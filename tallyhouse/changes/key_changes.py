"""Handle key updates in logs with ``seq``, ``op``, ``old_id``, ``new_id`` and a row image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when


def split_key_changes(log: DataFrame) -> DataFrame:
    """Deduplicate the valid changes and rewrite them so each affects a single ``row_id``.

    A key change becomes a delete of the old id and an insert of the new id, with the old id in
    ``moved_from``. Because the log has full row images, each id can then be processed
    independently, even when key changes are chained or ids are swapped.
    """
    op = col("op")
    old_id = col("old_id")
    new_id = col("new_id")
    is_key_change = (op == "update") & (old_id != new_id)

    def build_change(
        change_op: Column, row_id: Column, new_row: Column, moved_from: Column
    ) -> Column:
        names = ("op", "row_id", "new_row", "moved_from")
        return struct(
            *(
                c.alias(n)
                for c, n in zip((change_op, row_id, new_row, moved_from), names)
            )
        )

    delete = build_change(lit("delete"), old_id, lit(None), lit(None))
    upsert = build_change(
        when(is_key_change, "insert").otherwise(op),
        new_id,
        col("new_row"),
        when(is_key_change, old_id),
    )
    split_changes = array(
        when(is_key_change | (op == "delete"), delete), when(op != "delete", upsert)
    )
    valid_changes = log.filter(_rejection_reason().isNull()).distinct()
    return valid_changes.select("seq", "ts", inline(array_compact(split_changes)))


def unusable_changes(log: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their rejection ``reason``."""
    return (
        log.withColumn("reason", _rejection_reason())
        .dropna(subset=["reason"])
        .distinct()
    )


def _rejection_reason() -> Column:
    op = col("op")
    return (
        when(~op.isin("insert", "update", "delete"), "unknown_op")
        .when((op != "insert") & col("old_id").isNull(), "no_old_id")
        .when((op != "delete") & col("new_id").isNull(), "no_new_id")
    )
