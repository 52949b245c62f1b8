"""Reports on page views, purchases and overall activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, hll_sketch_estimate, lit

from tallyhouse.jobs.activity.inputs import (
    load_activities,
    month_start,
    deduplicate_activities,
)
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.summaries import merge_summaries, summarize
from tallyhouse.operators.windows import top_per_group
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.tables import load_table


@job
def page_views_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and distinct visitors per month, country and device."""
    views = load_activities(spark, data_dir, "view")
    return (
        deduplicate_activities(
            views, "user_id", month_start(), "country_code", "device_type"
        )
        .groupBy("month_start", "country_code", "device_type")
        .agg(
            count("*").alias("view_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


@job
def user_view_timelines(
    spark: SparkSession, data_dir: str, *, size: int = 20
) -> DataFrame:
    """Return each user's latest page views, newest first."""
    views = deduplicate_activities(
        load_activities(spark, data_dir, "view"), "user_id", "page_url", "ts"
    )
    latest = top_per_group(
        views, ["user_id"], [desc("ts"), desc("log_id")], size, rank="position"
    )
    return latest.select("user_id", "position", "log_id", "page_url", "ts")


@job
def monthly_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total points earned per user and month."""
    purchases = load_activities(spark, data_dir, "purchase")
    return (
        deduplicate_activities(purchases, "user_id", month_start(), "points")
        .groupBy("user_id", "month_start")
        .agg(count("*").alias("purchase_count"), F.sum("points").alias("total_points"))
    )


@job
def activity_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    load_number: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Write daily summaries per activity type and roll them up into a monthly report.

    For an incremental load, run on only the new rows with the same ``out_dir`` and the next load
    number. Rows are deduplicated against the ids processed by earlier loads, reading only the ids
    within the new load's date range.
    """
    out_dir = resolve_output_dir(spark, out_dir, "activity-rollup")
    group_cols = ["activity_date", "activity_type"]
    id_cols = ["activity_date", "log_id"]
    log = load_table(spark, data_dir, "activity_log")
    id_table = BatchTable(spark, f"{out_dir}/counted_ids", log.select(id_cols).schema)
    new_rows = deduplicate_activities(log, *group_cols, "points", "user_id")
    if other_loads := [
        batch_id for batch_id in id_table.batch_ids() if batch_id != load_number
    ]:
        start, end = log.agg(F.min("activity_date"), F.max("activity_date")).first()
        processed_ids = id_table.read_batches(other_loads)
        ids_in_range = processed_ids.filter(
            col("activity_date").between(lit(start), lit(end))
        )
        new_rows = new_rows.join(ids_in_range, "log_id", "left_anti")
    new_rows = materialize(new_rows)
    id_table.append(load_number, new_rows.sortWithinPartitions(id_cols))

    daily_summaries = summarize(
        new_rows, group_cols, measure="points", entity="user_id"
    )
    summary_table = BatchTable(
        spark, f"{out_dir}/daily_summaries", daily_summaries.schema
    )
    summary_table.append(load_number, daily_summaries)
    return merge_summaries(
        summary_table.read(), [month_start(), "activity_type"]
    ).select(
        "month_start",
        "activity_type",
        col("row_count").alias("event_count"),
        col("total").alias("total_points"),
        col("lowest").alias("min_points"),
        col("highest").alias("max_points"),
        hll_sketch_estimate("entities").alias("unique_users"),
    )
