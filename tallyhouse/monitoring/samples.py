"""Host health metrics from periodic samples. Rows with equal ``host`` and ``ts`` are duplicates."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    rank,
    struct,
    when,
)

from tallyhouse.functions.dates import micros_between
from tallyhouse.functions.logic import is_true
from tallyhouse.functions.numbers import (
    classify_by_threshold,
    percent_of,
    readable_size,
    rounded_ratio,
    widen_to_decimal,
)
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group, lag, with_windows
from tallyhouse.plans.lineage import materialize

# (warning, critical) thresholds. A reading must exceed a threshold to trigger an alert.
GAUGE_LIMITS = {"heap_pct": (75, 85), "disk_pct": (80, 90), "pending_tasks": (10, 50)}
RATE_DROP_LIMITS_PCT = (20, 50)
HEALTH_SEVERITIES = {"yellow": "warning", "red": "critical"}

HIT_RATIO_TARGET_PCT = 99
CLEANUP_DEAD_RATIO = Fraction(1, 5)


def get_latest_readings(samples: DataFrame, column: str) -> DataFrame:
    """Return the latest non-null value of ``column`` for each ``host``."""
    readings = samples.select("host", "ts", column).filter(col(column).isNotNull())
    return first_per_group(readings, ["host"], [desc("ts")]).drop("ts")


def find_unused_indexes(samples: DataFrame) -> DataFrame:
    """Return each host's non-unique indexes that have never been scanned."""
    return (
        get_latest_readings(samples, "index_stats")
        .select("host", inline("index_stats"))
        .filter((col("idx_scan") == 0) & ~col("is_unique"))
        .select("host", "table_name", "index_name", "size_bytes")
        .withColumn("size_text", readable_size(col("size_bytes")))
    )


def compute_table_health(
    samples: DataFrame, max_dead_ratio: Fraction = CLEANUP_DEAD_RATIO
) -> DataFrame:
    """Compute bloat, a cleanup flag and sequential scan rank for each host's non-empty tables."""
    live_tuples = widen_to_decimal("n_live_tup")
    dead_tuples = widen_to_decimal("n_dead_tup")
    scanned_rows = when(col("seq_scan") > 0, col("seq_tup_read"))
    host_window = Window.partitionBy("host").orderBy(scanned_rows.desc_nulls_last())
    return (
        get_latest_readings(samples, "table_stats")
        .select("host", inline("table_stats"))
        .filter(col("n_live_tup") > 0)
        .select(
            "host",
            "table_name",
            "n_live_tup",
            "n_dead_tup",
            "seq_tup_read",
            rounded_ratio(dead_tuples * 100, live_tuples).alias("bloat_pct"),
            (
                dead_tuples * max_dead_ratio.denominator
                > live_tuples * max_dead_ratio.numerator
            ).alias("needs_cleanup"),
            when(scanned_rows.isNotNull(), rank().over(host_window)).alias("scan_rank"),
        )
    )


def compute_hit_ratios(
    samples: DataFrame, target_pct: int = HIT_RATIO_TARGET_PCT
) -> DataFrame:
    """Compute each host's buffer hit ratio between consecutive samples with both read counters.

    A counter decrease indicates a restart, so the sample's own totals are used as the deltas.
    """
    with_previous = _with_previous_samples(
        samples, ["read_requests", "disk_reads"], depth=1
    )
    was_reset = (col("read_requests") < col("previous_1.read_requests")) | (
        col("disk_reads") < col("previous_1.disk_reads")
    )

    def counter_delta(counter: str) -> Column:
        return col(counter) - when(was_reset, 0).otherwise(col("previous_1")[counter])

    requests = nullif(widen_to_decimal("requests"), lit(0))
    scaled_hits = (requests - col("misses")) * 100
    return with_previous.select(
        "host",
        "ts",
        counter_delta("read_requests").alias("requests"),
        counter_delta("disk_reads").alias("misses"),
        was_reset.alias("was_reset"),
    ).withColumns(
        {
            "hit_pct": rounded_ratio(scaled_hits, requests),
            "below_target": scaled_hits <= requests * target_pct,
        }
    )


def gauge_alerts(samples: DataFrame) -> DataFrame:
    """Return ``severity`` and ``reading`` for each sample and ``metric`` over its threshold."""

    def build_alert(metric: str, severity: Column, reading: Column) -> Column:
        return struct(
            lit(metric).alias("metric"),
            severity.alias("severity"),
            reading.cast("double").alias("reading"),
        )

    gauges = [
        build_alert(
            name,
            classify_by_threshold(
                col(name), {"warning": warning, "critical": critical}
            ),
            col(name),
        )
        for name, (warning, critical) in GAUGE_LIMITS.items()
    ]
    health_severity = coalesce(
        *(when(col("health") == k, v) for k, v in HEALTH_SEVERITIES.items())
    )
    alerts = inline(array(*gauges, build_alert("health", health_severity, lit(None))))
    return (
        samples.select("host", "ts", alerts)
        .filter(col("severity").isNotNull())
        .distinct()
    )


def rate_drop_alerts(samples: DataFrame, counter: str) -> DataFrame:
    """Return alerts for sharp drops in the rate of ``counter``, in the ``gauge_alerts`` schema.

    Consecutive rates are compared by cross-multiplying integers, so rounding never triggers an
    alert for a drop exactly at a threshold.
    """
    current = struct("ts", counter)
    lag_1 = col("previous_1")
    lag_2 = col("previous_2")

    def counter_delta(earlier: Column, later: Column) -> Column:
        return (widen_to_decimal(later[counter]) - earlier[counter]).cast(
            "decimal(20,0)"
        )

    def duration_us(earlier: Column, later: Column) -> Column:
        return micros_between(earlier["ts"], later["ts"]).cast("decimal(17,0)")

    scaled_previous_rate = counter_delta(lag_2, lag_1) * duration_us(lag_1, current)
    scaled_drop = scaled_previous_rate - counter_delta(lag_1, current) * duration_us(
        lag_2, lag_1
    )
    is_warning, is_critical = (
        scaled_drop * 100 > scaled_previous_rate * limit
        for limit in RATE_DROP_LIMITS_PCT
    )
    return (
        _with_previous_samples(samples, [counter], depth=2)
        .filter(
            is_true(
                (counter_delta(lag_1, current) >= 0)
                & (counter_delta(lag_2, lag_1) > 0)
                & is_warning
            )
        )
        .select(
            "host",
            "ts",
            lit("rate_drop").alias("metric"),
            when(is_critical, "critical").otherwise("warning").alias("severity"),
            percent_of(scaled_drop, scaled_previous_rate).alias("reading"),
        )
    )


def _with_previous_samples(
    samples: DataFrame, counters: list[str], depth: int
) -> DataFrame:
    """Add ``depth`` lags as ``previous_<n>``, dropping samples with nulls or too little history."""
    readings = samples.select("host", "ts", *counters).dropna().distinct()
    lags = {
        f"previous_{n}": lag(struct("ts", *counters), n) for n in range(1, depth + 1)
    }
    with_previous = with_windows(materialize(readings), ["host"], ["ts"], **lags)
    return with_previous.filter(col(f"previous_{depth}").isNotNull())
