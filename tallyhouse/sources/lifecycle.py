"""Log lifecycle management: rollover into generations and tiered retention."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, lit, when

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import ceil_div
from tallyhouse.operators.windows import row_number, running_sum, with_windows
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.sources.layout import publish_compacted, with_file_counts


def with_generations(
    log: DataFrame, ts_column: str, id_column: str, max_rows: int
) -> DataFrame:
    """Add ``log_date`` and a gapless, 1-based ``generation``, ordered by timestamp and id.

    A generation rolls over at the end of its UTC day or when it reaches ``max_rows`` entries.
    """
    dated = log.withColumn("log_date", utc_date(ts_column))
    daily_generations = dated.groupBy("log_date").agg(
        ceil_div(count("*"), max_rows).alias("own")
    )
    offsets = with_windows(
        materialize(daily_generations),
        [],
        ["log_date"],
        through=running_sum(col("own")),
    ).select("log_date", (col("through") - col("own")).alias("_earlier"))
    numbered = with_windows(
        dated, ["log_date"], [ts_column, id_column], _number=row_number()
    )
    generation = col("_earlier") + ceil_div(col("_number"), max_rows)
    return numbered.join(broadcast_if_small(offsets), "log_date").select(
        *dated.columns, generation.alias("generation")
    )


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds for storage tiers, in whole days since the end of a partition's date."""

    warm_days: int = 2
    cold_days: int = 7
    expiry_days: int = 90
    hot_file_rows: int = 250_000
    merged_file_rows: int = 4_000_000

    def tier(self, age_days: Column) -> Column:
        return (
            when(age_days >= self.expiry_days, "expired")
            .when(age_days >= self.cold_days, "cold")
            .when(age_days >= self.warm_days, "warm")
            .otherwise("hot")
        )


def apply_retention(
    log: DataFrame, ts_column: str, path: str, as_of: datetime, policy: RetentionPolicy
) -> DataFrame:
    """Publish unexpired entries partitioned by tier and date, and return a retention report.

    Hot partitions use small files for read parallelism; older ones are compacted into large
    files. The report covers every date in the log, with columns ``log_date``, ``age_days``,
    ``tier``, ``row_count`` and ``kept_rows``.
    """
    age_days = datediff(utc_date(lit(as_of)), "log_date") - 1
    tiered = log.withColumn("log_date", utc_date(ts_column)).withColumn(
        "tier", policy.tier(age_days)
    )
    partition_counts = materialize(
        tiered.groupBy("tier", "log_date").agg(count("*").alias("row_count"))
    )
    is_hot = col("tier") == "hot"
    rows_per_file = when(is_hot, policy.hot_file_rows).otherwise(
        policy.merged_file_rows
    )
    published = publish_compacted(
        tiered.filter(col("tier") != "expired"),
        path,
        ["tier", "log_date"],
        with_file_counts(partition_counts, rows_per_file),
    )
    retained_counts = published.groupBy("log_date").agg(count("*").alias("kept_rows"))
    return (
        partition_counts.join(retained_counts, "log_date", "left")
        .select(
            "log_date", age_days.alias("age_days"), "tier", "row_count", "kept_rows"
        )
        .fillna(0, ["kept_rows"])
    )
