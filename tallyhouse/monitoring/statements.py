"""Latency and table access metrics from a fleet's statement log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx

from tallyhouse.functions.dates import SECOND_US
from tallyhouse.functions.numbers import (
    classify_by_threshold,
    percent_of,
    rounded_ratio,
    widen_to_decimal,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import top_per_group

# Per-severity thresholds, in microseconds, that statement latency or p99 latency must exceed.
SLOW_LIMITS_US = {"slow": SECOND_US // 2, "info": 5 * SECOND_US, "warn": 10 * SECOND_US}
TAIL_LIMITS_US = {"warning": SECOND_US, "critical": 5 * SECOND_US}


def rank_by_total_time(
    entries: DataFrame, key: str, duration_us_column: str, size: int
) -> DataFrame:
    """Return the top ``size`` values of ``key`` by total duration.

    Includes ``rank``, ``count``, and ``total_ms``, ``avg_ms`` and ``max_ms`` to two decimal places.
    """
    totals = entries.groupBy(key).agg(
        count("*").alias("count"),
        F.sum(widen_to_decimal(duration_us_column)).alias("total_us"),
        F.max(duration_us_column).alias("max_us"),
    )
    return top_per_group(totals, [], [desc("total_us"), key], size, rank="rank").select(
        key,
        "rank",
        "count",
        rounded_ratio(col("total_us"), lit(1_000)).alias("total_ms"),
        rounded_ratio(col("total_us"), col("count") * 1_000).alias("avg_ms"),
        rounded_ratio(col("max_us"), lit(1_000)).alias("max_ms"),
    )


def find_slow_statements(
    entries: DataFrame, limits_us: dict[str, int] = SLOW_LIMITS_US
) -> DataFrame:
    """Return the entries that exceed the lowest latency threshold, with their ``severity``."""
    elapsed = col("elapsed_us")
    slow_entries = entries.filter(elapsed > min(limits_us.values()))
    return slow_entries.withColumn(
        "severity", classify_by_threshold(elapsed, limits_us)
    )


def summarize_access(entries: DataFrame) -> DataFrame:
    """Count reads and writes per table and index, with each index's share of table statements."""
    op = col("op")
    table_entries = entries.dropna(subset=["table_name"])
    index_counts = table_entries.groupBy("table_name", "index_name").agg(
        count("*").alias("total_ops"),
        count_if(op == "select").alias("read_count"),
        count_if(op.isin("insert", "update", "delete")).alias("write_count"),
        *(
            count_if(op == name).alias(f"{name}_count")
            for name in ("insert", "update", "delete")
        ),
    )
    return lookup_join(
        index_counts, table_entries.groupBy("table_name").count(), ["table_name"]
    ).select(
        *index_counts.columns,
        percent_of(col("total_ops"), col("count")).alias("table_pct"),
    )


def compute_latency_percentiles(
    entries: DataFrame,
    keys: Sequence[str | Column],
    limits_us: dict[str, int] = TAIL_LIMITS_US,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate p50 and p99 latency per group with a mergeable sketch, and classify p99 severity.

    Each estimate is a value from the group, with a relative rank error of at most 1 / ``accuracy``.
    """
    percentiles = percentile_approx("elapsed_us", [0.5, 0.99], accuracy)
    return (
        entries.dropna(subset=["elapsed_us"])
        .groupBy(*keys)
        .agg(
            count("*").alias("statement_count"),
            F.max("elapsed_us").alias("max_us"),
            percentiles[0].alias("p50_us"),
            percentiles[1].alias("p99_us"),
        )
        .withColumn(
            "severity", classify_by_threshold(col("p99_us"), limits_us, otherwise="ok")
        )
    )
