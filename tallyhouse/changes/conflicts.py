"""Detect changes that conflict with the state of their target row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, struct, when

from tallyhouse.changes.log import TRANSACTION_KEY, get_image_columns
from tallyhouse.functions.logic import is_true
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.slicing import SortKey
from tallyhouse.operators.windows import lag, with_windows
from tallyhouse.plans.lineage import materialize


def find_conflicts(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return conflicting changes with ``conflict``, ``previous_seq`` and ``differing_columns``.

    Each change is checked against the result of the previous change to its key, even if that one
    conflicted, or against ``snapshot`` if it is the first. An insert of an existing row is a
    ``duplicate_key``. An update or delete is a ``missing_row`` if the row does not exist, and a
    ``stale_image`` if its before-image differs from the row.
    """
    image_columns = get_image_columns(changes)
    log_changes = changes.select(
        col("row_id").alias(key), "seq", *TRANSACTION_KEY, "op", "old_row", "new_row"
    )
    snapshot_inserts = snapshot.select(
        key, lit("insert").alias("op"), struct(*image_columns).alias("new_row")
    )
    with_previous = with_windows(
        materialize(union_all([log_changes.distinct(), snapshot_inserts])),
        [key],
        [SortKey("seq", nulls_last=False)],
        previous=lag(struct("seq", "op", "new_row")),
    )

    row_exists = is_true(col("previous.op") != "delete")
    previous_row = col("previous.new_row")
    mismatches = (
        when(~previous_row[name].eqNullSafe(col("old_row")[name]), name)
        for name in image_columns
    )
    differing_columns = array_compact(array(*mismatches))
    conflict = (
        when(col("op") == "insert", when(row_exists, "duplicate_key"))
        .when(~row_exists, "missing_row")
        .when(size(differing_columns) > 0, "stale_image")
    )
    stale_columns = when(conflict == "stale_image", differing_columns).otherwise(
        array()
    )
    return with_previous.filter(conflict.isNotNull()).select(
        "seq",
        *TRANSACTION_KEY,
        key,
        "op",
        conflict.alias("conflict"),
        col("previous.seq").alias("previous_seq"),
        stale_columns.alias("differing_columns"),
    )
