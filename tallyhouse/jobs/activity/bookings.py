"""Room booking conflicts and availability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    least,
    lit,
    unix_date,
    unix_micros,
)

from tallyhouse.functions.dates import DAY_US, HOUR_US
from tallyhouse.functions.numbers import ceil_div, floor_div
from tallyhouse.functions.ranges import is_nonempty
from tallyhouse.jobs.activity.inputs import load_activities, deduplicate_activities
from tallyhouse.jobs.common import job
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered_joins import overlap_self_join
from tallyhouse.operators.series import explode_series


@job
def booking_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of overlapping bookings for the same room, with the overlap interval."""
    return overlap_self_join(
        _load_bookings(spark, data_dir), ["room_id"], "log_id"
    ).select(
        col("left.log_id").alias("first_id"),
        col("right.log_id").alias("second_id"),
        "room_id",
        col("lo").alias("overlap_start"),
        col("hi").alias("overlap_end"),
    )


@job
def room_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 1, 31),
    from_hour: int = 10,
    until_hour: int = 12,
) -> DataFrame:
    """Count the bookings that overlap a daily UTC slot per room and day, and flag free slots."""
    bookings = _load_bookings(spark, data_dir)
    start_day = unix_date(lit(first_day))
    end_day = unix_date(lit(last_day))
    first_overlap_day = floor_div(unix_micros("lo") - until_hour * HOUR_US, DAY_US) + 1
    last_overlap_day = ceil_div(unix_micros("hi") - from_hour * HOUR_US, DAY_US) - 1
    booked_slots = explode_series(
        bookings.filter(is_nonempty(col("lo"), col("hi"))),
        "day",
        greatest(start_day, first_overlap_day),
        least(end_day, last_overlap_day),
    )
    all_slots = explode_series(
        bookings.select("room_id").distinct(), "day", start_day, end_day
    )
    return (
        union_all([all_slots, booked_slots])
        .groupBy(
            "room_id", date_from_unix_date(col("day").cast("int")).alias("slot_date")
        )
        .agg(count("log_id").alias("booking_count"))
        .withColumn("is_free", col("booking_count") == 0)
    )


def _load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = load_activities(spark, data_dir, "booking").dropna(
        subset=["room_id", "during"]
    )
    return deduplicate_activities(bookings, "room_id", "during.lo", "during.hi")
