"""Reports on key access patterns in a key-value store."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallyhouse.functions.text import matches_glob
from tallyhouse.jobs.common import AS_OF, job
from tallyhouse.keyvalue import traffic
from tallyhouse.operators.paging import paginate
from tallyhouse.sources.tables import load_table


@job
def cache_invalidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the write that invalidated each client-cacheable read, and the time to invalidation."""
    return traffic.find_invalidations(
        load_table(spark, data_dir, "command_log"), col("cache_key")
    )


@job
def prefix_invalidations(
    spark: SparkSession, data_dir: str, *, separator: str = ":"
) -> DataFrame:
    """Like ``cache_invalidations``, but for clients notified of all writes in a key's namespace."""
    namespace = substring_index("cache_key", separator, 1)
    return traffic.find_invalidations(
        load_table(spark, data_dir, "command_log"), namespace
    )


@job
def key_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    half_life_hours: float = 1.0,
) -> DataFrame:
    """Compute each key's idle time and decayed access frequency to identify hot and cold keys."""
    log = load_table(spark, data_dir, "command_log")
    return traffic.heat(log, as_of, timedelta(hours=half_life_hours))


@job
def key_slot_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of keys and commands across a cluster's hash slots."""
    return traffic.compute_slot_load(load_table(spark, data_dir, "command_log"))


@job
def scan_keys_in_pages(
    spark: SparkSession, data_dir: str, *, glob: str = "{user:*}:*", size: int = 100
) -> DataFrame:
    """Paginate the keys matching a glob, with cursors for ``paging.get_page_after``."""
    keys = load_table(spark, data_dir, "command_log").select("cache_key")
    matching_keys = keys.filter(matches_glob(col("cache_key"), glob)).distinct()
    return paginate(matching_keys, ["cache_key"], size, cursor="after").select(
        "cache_key", "page_no", "position", col("after.cache_key").alias("after_key")
    )
