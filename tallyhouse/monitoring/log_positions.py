"""Compute checkpoint age and replication lag in bytes from write-ahead log positions (LSNs).

Malformed LSNs are treated as null. Samples with the same host and timestamp are assumed to be
duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.dates import SECOND_US, micros_between
from tallyhouse.functions.numbers import parse_log_position, widen_to_decimal
from tallyhouse.operators.ordered_joins import asof_join
from tallyhouse.operators.windows import lag, with_windows
from tallyhouse.plans.lineage import materialize


def compute_checkpoint_ages(samples: DataFrame, max_log_bytes: int) -> DataFrame:
    """Compute the checkpoint age and unflushed bytes for each sample with a written LSN.

    Log growth is measured from the host's previous such sample, and is null if the LSN decreased.
    """
    parsed = _parsed(samples, "written", "flushed", "checkpoint").dropna(
        subset=["written"]
    )
    written = col("written")
    age = widen_to_decimal(written - col("checkpoint"))
    growth = when(
        written >= col("last_written"), widen_to_decimal(written - col("last_written"))
    )
    elapsed_seconds = micros_between("last_ts", "ts") / SECOND_US
    lagged = with_windows(
        parsed, ["host"], ["ts"], last_written=lag("written"), last_ts=lag("ts")
    )
    return lagged.select(
        "host",
        "ts",
        age.alias("checkpoint_age_bytes"),
        widen_to_decimal(written - col("flushed")).alias("unflushed_bytes"),
        (age > max_log_bytes).alias("over_limit"),
        growth.alias("generated_bytes"),
        (growth.cast("double") / elapsed_seconds).alias("bytes_per_second"),
    )


def compute_replication_lag(samples: DataFrame, retention_bytes: int) -> DataFrame:
    """Compute each replica sample's lag behind the latest sample of its direct upstream source.

    An as-of join avoids a row explosion when one source has many replicas.
    """

    def lag_bytes(lsn_column: str) -> Column:
        delta = col("source.written") - col(lsn_column)
        return widen_to_decimal(when(delta < 0, 0).otherwise(delta))

    parsed = _parsed(samples, "written", "flushed", "replayed")
    sources = parsed.dropna(subset=["written"]).select(
        col("host").alias("source_host"), "ts", struct("ts", "written").alias("source")
    )
    replicas = parsed.dropna(subset=["source_host"])
    return asof_join(replicas, sources, ["source_host"], "ts", "source").select(
        "host",
        "ts",
        "source_host",
        col("source.ts").alias("source_ts"),
        lag_bytes("written").alias("write_lag_bytes"),
        lag_bytes("flushed").alias("flush_lag_bytes"),
        lag_bytes("replayed").alias("replay_lag_bytes"),
        (lag_bytes("written") > retention_bytes).alias("beyond_kept_log"),
    )


def _parsed(samples: DataFrame, *lsn_names: str) -> DataFrame:
    offsets = (parse_log_position(col(f"{name}_lsn")).alias(name) for name in lsn_names)
    return materialize(samples.select("host", "ts", "source_host", *offsets).distinct())
