"""Compare transactions applied on replicas with those committed on their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.changes import transactions
from tallyhouse.changes.log import commits
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.monitoring.samples import get_latest_readings
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table


@job
def replica_missing_transactions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Summarise committed transactions missing from each replica's latest sample, per source.

    The missing transaction numbers are written as ranges to ``missing_ranges``.
    """
    latest = get_latest_readings(
        load_table(spark, data_dir, "server_stats"), "executed_set"
    )
    replicas = materialize(transactions.parse_executed_ranges(latest))
    missing = publish(
        transactions.missing_ranges(
            replicas, commits(load_table(spark, data_dir, "change_log"))
        ),
        f"{resolve_output_dir(spark, out_dir, 'replica-gaps')}/missing_ranges",
    )
    totals = missing.groupBy("host", "origin").agg(
        F.sum(transactions.span_length()).alias("missing_count"),
        F.min("first_txn").alias("first_missing"),
        F.max("last_txn").alias("last_missing"),
    )
    return (
        replicas.select("host", "origin")
        .join(totals, ["host", "origin"], "left")
        .fillna(0, ["missing_count"])
        .withColumn("is_complete", col("missing_count") == 0)
    )


@job
def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replication lag in transactions and seconds per replica, source and sample."""
    samples = load_table(spark, data_dir, "server_stats").select(
        "host", "ts", "executed_set"
    )
    return transactions.compute_replica_lag(
        transactions.parse_executed_ranges(samples.distinct()),
        commits(load_table(spark, data_dir, "change_log")),
    )
