"""Partition and back up the activity log."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.jobs.activity.inputs import month_start
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.sources.layout import RangePartitioning, PartitionedTable
from tallyhouse.sources.snapshots import SnapshotRepository
from tallyhouse.sources.tables import load_table

YEARLY_PARTITIONS = RangePartitioning(
    "activity_date",
    {f"p{year}": date(year + 1, 1, 1) for year in range(2022, 2026)},
    catch_all="p_future",
)


@job
def partition_activity_by_year(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated activities partitioned by year, and summarise each partition."""
    log = load_table(spark, data_dir, "activity_log")
    path = f"{resolve_output_dir(spark, out_dir, 'partitioned-activity')}/activity_log"
    table = PartitionedTable(
        spark, path, log.schema, {"partition_name": YEARLY_PARTITIONS}
    )
    table.write(log, order=["activity_date", "log_id"], drop_copies=True)
    return (
        table.read()
        .groupBy("partition_name", "activity_type")
        .agg(
            count("*").alias("row_count"),
            coalesce(F.sum("points"), lit(0)).alias("total_points"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
        )
    )


@job
def backup_and_restore_log(
    spark: SparkSession,
    data_dir: str,
    *,
    first_taken_at: datetime = datetime(2025, 12, 15, tzinfo=UTC),
    restore_year: int = 2025,
    out_dir: str | None = None,
) -> DataFrame:
    """Snapshot the log's past and current state by month, then restore a year from the first.

    Returns, per month, the row count in each snapshot, whether the second snapshot reused the
    first one's data, and the restored row count.
    """
    out_dir = resolve_output_dir(spark, out_dir, "activity-backup")
    log = load_table(spark, data_dir, "activity_log").select("*", month_start())
    repository = SnapshotRepository(
        spark, f"{out_dir}/snapshots", log.schema, "month_start"
    )
    first = repository.take("first", log.filter(col("received_at") < first_taken_at))
    second = repository.take("second", log, previous="first")
    restored = repository.restore(
        "first",
        f"{out_dir}/restored_activity_log",
        F.year("month_start") == restore_year,
    )
    action = (
        when(first.row_count.isNull(), "new")
        .when(second.stored_in == "first", "reused")
        .otherwise("changed")
    )
    return (
        second.join(first, "month_start", "left")
        .join(restored.groupBy("month_start").count(), "month_start", "left")
        .select(
            "month_start",
            first.row_count.alias("first_rows"),
            second.row_count.alias("second_rows"),
            action.alias("action"),
            col("count").alias("restored_rows"),
        )
        .fillna(0)
    )
