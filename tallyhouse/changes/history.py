"""Row version history (SCD Type 2) and point-in-time reads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.changes.log import ROW_KEY, get_image_columns
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.ranges import covers
from tallyhouse.operators.joins import salted_join, union_all
from tallyhouse.operators.ordered_joins import asof_join
from tallyhouse.operators.slicing import SortKey
from tallyhouse.operators.windows import lead, running_sum, with_windows
from tallyhouse.plans.lineage import materialize


def prepend_snapshot(
    changes: DataFrame, snapshot: DataFrame, table_name: str, key: str
) -> DataFrame:
    """Add each ``snapshot`` row to ``changes`` as an initial insert with null ``seq`` and ``ts``."""
    inserts = snapshot.select(
        lit(table_name).alias("table_name"),
        lit("insert").alias("op"),
        col(key).alias("row_id"),
        struct(*get_image_columns(changes)).alias("new_row"),
    )
    return union_all([changes, inserts])


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build one version per insert or update, valid until the row is next changed or deleted.

    Returns ``table_name``, ``row_id``, a 1-based ``version_no``, ``new_row``, and the half-open
    ranges ``valid_from_seq`` to ``valid_to_seq`` and ``valid_from`` to ``valid_to``.
    """
    starts_version = col("op") != "delete"
    return (
        with_windows(
            materialize(
                changes.select(*ROW_KEY, "seq", "ts", "op", "new_row").distinct()
            ),
            ROW_KEY,
            [SortKey("seq", nulls_last=False)],
            version_no=running_sum(starts_version.cast("int")),
            valid_to_seq=lead("seq"),
            valid_to=lead("ts"),
        )
        .filter(starts_version)
        .withColumnsRenamed({"seq": "valid_from_seq", "ts": "valid_from"})
        .drop("op")
    )


def read_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the output of ``build_version_history`` to the versions valid at ``as_of``."""
    return history.filter(covers(col("valid_from"), col("valid_to"), lit(as_of)))


def is_obsolete_version(cutoff: datetime) -> Column:
    """Return whether a version is invisible to all reads at or after ``cutoff``."""
    return is_true(col("valid_to") <= cutoff)


def with_visible_row(
    readers: DataFrame,
    read_at: str,
    snapshot: DataFrame,
    committed: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each reader on ``key`` to the row visible to a snapshot read at ``read_at``.

    The first column of ``readers`` must be the reader id, and ``committed`` holds changes with
    their ``committed_at``. Among the changes committed by the read time, the one with the highest
    ``seq`` is used and its ``seq`` is returned as ``version_seq``. If there is none, the read falls
    back to ``snapshot``. The ``visible`` struct holds ``columns``, or is null if no row existed.
    """
    image = struct(*(col("new_row")[name].alias(name) for name in columns))
    version = struct("seq", when(col("op") != "delete", image).alias("image"))
    events = committed.select(
        col("row_id").alias(key),
        col("committed_at").alias(read_at),
        version.alias("_version"),
    )
    snapshot_rows = snapshot.select(key, struct(*columns).alias("_original"))
    with_version = asof_join(readers, materialize(events), [key], read_at, "_version")
    latest_version = col("_version")
    visible_row = when(latest_version.isNull(), col("_original")).otherwise(
        latest_version["image"]
    )
    return salted_join(
        with_version,
        snapshot_rows,
        [key],
        "left",
        spread_by=readers.columns[0],
        keys_like=readers,
    ).select(
        *readers.columns,
        latest_version["seq"].alias("version_seq"),
        visible_row.alias("visible"),
    )
