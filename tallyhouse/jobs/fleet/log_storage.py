"""Rollover, retention and search jobs for the stored statement log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, lit

from tallyhouse.functions.logic import is_true
from tallyhouse.functions.text import STANDARD
from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.aliases import TableAlias, read_datasets
from tallyhouse.sources.lifecycle import (
    RetentionPolicy,
    apply_retention,
    with_generations,
)
from tallyhouse.sources.parquet import publish, publish_partitioned
from tallyhouse.sources.tables import load_table


@job
def rollover_statement_log(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rows: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Roll the log over by age and row count behind one alias, and summarize each generation."""
    out_dir = resolve_output_dir(spark, out_dir, "log-generations")
    log = load_table(spark, data_dir, "statement_log")
    path = f"{out_dir}/generations"
    entries = with_generations(log, "ts", "entry_id", max_rows)
    publish_partitioned(entries, path, ["log_date"], order=["ts", "entry_id"])
    alias = TableAlias(spark, f"{out_dir}/statement_log")
    alias.point_to(path)

    published = alias.read(entries.schema)
    latest_generation = published.agg(F.max("generation")).scalar()
    return (
        published.groupBy("generation", "log_date")
        .agg(
            count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("is_write_target", col("generation") == latest_generation)
    )


@job
def apply_log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the log's unexpired days to hot, warm and cold tiers, and report on every day."""
    path = f"{resolve_output_dir(spark, out_dir, 'tiered-log')}/statement_log_{as_of:%Y%m%d}"
    log = load_table(spark, data_dir, "statement_log")
    return apply_retention(log, "ts", path, as_of, RetentionPolicy())


@job
def search_logs_across_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "connection timeout",
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the log into three datasets in two locations, and search the last hour's errors."""
    out_dir = resolve_output_dir(spark, out_dir, "log-datasets")
    primary_dir = f"{out_dir}/primary"
    secondary_dir = f"{out_dir}/secondary"
    log = load_table(spark, data_dir, "statement_log")
    is_read = col("op") == "select"
    is_write = col("op").isin("insert", "update", "delete")
    publish(log.filter(is_read), f"{primary_dir}/logs-reads")
    publish(log.filter(is_write), f"{primary_dir}/logs-writes")
    publish(log.filter(~is_true(is_read | is_write)), f"{secondary_dir}/logs-other")

    hits = read_datasets(spark, [primary_dir, secondary_dir], "logs-*").filter(
        (col("ts") >= as_of - timedelta(hours=1))
        & (col("log_level") == "error")
        & arrays_overlap(STANDARD.terms("message"), STANDARD.terms(lit(text)))
    )
    materialized_hits = materialize(
        hits.select("entry_id", "dataset", "host", "ts", "message")
    )
    return with_windows(
        materialized_hits, [], [desc("ts"), "entry_id"], position=row_number()
    )
