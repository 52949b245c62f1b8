"""Reports on the SQL statements executed across the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.text import statement_digest
from tallyhouse.jobs.common import job
from tallyhouse.monitoring import statements
from tallyhouse.sources.tables import load_for_parsing, load_table


@job
def statement_digests(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return the top statement digests by total execution time."""
    log = load_for_parsing(spark, data_dir, "statement_log")
    timed_statements = log.dropna(subset=["sql_text", "elapsed_us"])
    with_digests = timed_statements.withColumn("digest", statement_digest("sql_text"))
    report = statements.rank_by_total_time(with_digests, "digest", "elapsed_us", size)
    return report.withColumnRenamed("count", "exec_count")


@job
def wait_profile(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the top wait events by total wait time."""
    waits = load_table(spark, data_dir, "statement_log").dropna(
        subset=["wait_event", "wait_us"]
    )
    report = statements.rank_by_total_time(waits, "wait_event", "wait_us", size)
    return report.withColumnRenamed("count", "wait_count").drop("max_ms")


@job
def slow_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statements that took longer than 500 ms, with a severity level."""
    log = load_table(spark, data_dir, "statement_log")
    return statements.find_slow_statements(
        log.select("entry_id", "host", "ts", "sql_text", "elapsed_us")
    )


@job
def table_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reads and writes per table and index across all hosts."""
    return statements.summarize_access(load_table(spark, data_dir, "statement_log"))


@job
def latency_percentile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50 and p99 latency per day and table, with a severity level based on p99."""
    log = load_table(spark, data_dir, "statement_log")
    return statements.compute_latency_percentiles(
        log, [utc_date("ts").alias("log_date"), "table_name"]
    )
