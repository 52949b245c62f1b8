"""Key access metrics: cache invalidation, access frequency and load per cluster hash slot."""

from __future__ import annotations

import binascii
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pandas_udf,
    regexp_extract,
    struct,
    when,
)

from tallyhouse.functions.dates import SECOND_US, micros_between
from tallyhouse.functions.numbers import floor_div
from tallyhouse.keyvalue.commands import filter_commands
from tallyhouse.keyvalue.strings import WRITE_COMMANDS
from tallyhouse.operators.ordered_joins import asof_join
from tallyhouse.operators.windows import running_min

CACHED_READS = ("GET", "HGET", "HGETALL")
INVALIDATING_WRITES = (*WRITE_COMMANDS, "HSET", "HINCRBY")
SLOT_COUNT = 16_384


def find_invalidations(log: DataFrame, scope: Column) -> DataFrame:
    """Match each cached read to the next write in the same ``scope`` by any client.

    The scope is the key itself, or a key prefix for clients that subscribe to prefixes. Adds
    ``write_seq``, ``writer_id`` and ``fresh_us``, which are null if no write follows.
    """
    scoped = log.withColumn("scope", scope)
    reads = filter_commands(scoped, *CACHED_READS).drop("cmd", "args")
    writes = filter_commands(scoped, *INVALIDATING_WRITES).withColumn(
        "write", struct("seq", "client_id", "ts")
    )
    joined = asof_join(
        reads, writes, ["scope"], "seq", "write", pick=running_min, forward=True
    )
    return joined.select(
        "seq",
        "cache_key",
        "client_id",
        col("write.seq").alias("write_seq"),
        col("write.client_id").alias("writer_id"),
        micros_between("ts", "write.ts").alias("fresh_us"),
    )


def heat(log: DataFrame, as_of: datetime, half_life: timedelta) -> DataFrame:
    """Compute each key's access count, idle time and time-decayed frequency at ``as_of``."""
    age_us = micros_between("ts", lit(as_of))
    half_lives = age_us / (half_life.total_seconds() * SECOND_US)
    return (
        log.where(col("ts") <= as_of)
        .groupBy("cache_key")
        .agg(
            count("*").alias("access_count"),
            F.max("ts").alias("last_access"),
            floor_div(F.min(age_us), SECOND_US).alias("idle_seconds"),
            F.sum(F.pow(0.5, half_lives)).alias("heat"),
        )
    )


def hash_tag(key: Column) -> Column:
    """Return the text inside a key's first braces, or the whole key if it is missing or empty."""
    tag = regexp_extract(key, r"\A[^{]*+\{([^}]*+)\}", 1)
    return when(tag == "", key).otherwise(tag)


def compute_slot_load(log: DataFrame) -> DataFrame:
    """Compute the key count, command count and skew of each hash ``slot`` in use.

    ``skew`` is the slot's command count divided by the mean across all slots.
    """

    def crc16(tags: pd.Series) -> pd.Series:
        return tags.map(lambda tag: binascii.crc_hqx(tag, 0))

    slot = (
        pandas_udf(crc16, "int")(hash_tag(col("cache_key")).cast("binary")) % SLOT_COUNT
    )
    mean_load = log.agg(count("*") / SLOT_COUNT).scalar()
    return (
        log.groupBy("cache_key")
        .count()
        .withColumn("slot", slot)
        .groupBy("slot")
        .agg(count("*").alias("key_count"), F.sum("count").alias("command_count"))
        .withColumn("skew", col("command_count") / mean_load)
    )
