"""Reports and alerts on each host's counters, log positions, page cache and locks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.common import job
from tallyhouse.monitoring import locks, log_positions, page_cache, samples
from tallyhouse.sources.tables import load_table


@job
def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each host's non-unique indexes that have never been scanned, with their sizes."""
    return samples.find_unused_indexes(load_table(spark, data_dir, "server_stats"))


@job
def table_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bloat, cleanup needs and full-scan volume per host and table."""
    return samples.compute_table_health(load_table(spark, data_dir, "server_stats"))


@job
def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's buffer hit ratio between consecutive samples, accounting for restarts."""
    return samples.compute_hit_ratios(load_table(spark, data_dir, "server_stats"))


@job
def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning and critical alerts for health, heap, disk, queue length and indexing rate."""
    stats = load_table(spark, data_dir, "server_stats")
    return samples.gauge_alerts(stats).unionByName(
        samples.rate_drop_alerts(stats, "docs_indexed")
    )


@job
def blocking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each blocked session with the other sessions on the resource it is waiting for."""
    return locks.find_blocked_pairs(load_table(spark, data_dir, "lock_samples"))


@job
def deadlock_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deadlocked sessions in each lock sample, grouped by deadlock."""
    return locks.find_deadlocks(load_table(spark, data_dir, "lock_samples"))


@job
def checkpoint_age(
    spark: SparkSession, data_dir: str, *, log_bytes: int = 2**30
) -> DataFrame:
    """Compute checkpoint age, unflushed log size and log growth per sample.

    Checkpoint age is the amount of log that crash recovery would replay.
    """
    return log_positions.compute_checkpoint_ages(
        load_table(spark, data_dir, "log_positions"), log_bytes
    )


@job
def replica_byte_lag(
    spark: SparkSession, data_dir: str, *, kept_bytes: int = 2**30
) -> DataFrame:
    """Compute each replica's write, flush and replay lag in bytes per sample."""
    return log_positions.compute_replication_lag(
        load_table(spark, data_dir, "log_positions"), kept_bytes
    )


@job
def buffer_pool_contents(
    spark: SparkSession, data_dir: str, *, page_kb: int = 16
) -> DataFrame:
    """Summarize each host's page cache usage by page type, by table and by index."""
    return page_cache.summarize_page_cache(
        load_table(spark, data_dir, "buffer_pages"), page_kb
    )
