"""Parallelism and broadcast decisions based on data and cluster size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Read a session config value as an integer."""
    return int(spark.conf.get(key, str(default)))


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a fully parallel stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate qualifies ``df`` for auto-broadcast. Runs no job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the JSON-serialized size of ``df`` and check it against the broadcast limit."""
    max_bytes = get_int_setting(
        df.sparkSession, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    )
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if(is_small: bool, df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_small``; otherwise return ``df`` unchanged."""
    return broadcast(df) if is_small else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint only if it is within the broadcast limit."""
    return broadcast_if(fits_broadcast(df), df)
