"""Date and timestamp functions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    regexp_replace,
    regexp_substr,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tallyhouse.functions.numbers import floor_div

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"[+-]([01][0-9]|2[0-3]):[0-5][0-9]"

# Regex for each supported timestamp format, keyed by format name.
DATE_FORMATS = {
    "epoch_millis": r"[0-9]{1,14}",
    "iso": rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{1,6}})?(Z|{_OFFSET_PATTERN})?",
    "datetime": rf"{_DATE_PATTERN} {_TIME_PATTERN}",
    "date": rf"{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}",
}


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY_US).cast("int"))


def floor_time(timestamp: Column | str, width_us: int) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of ``width_us`` microseconds."""
    return timestamp_micros(floor_div(unix_micros(timestamp), width_us) * width_us)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def detect_date_format(text: Column) -> Column:
    """Return the name of the ``DATE_FORMATS`` entry that fully matches ``text``, or null."""
    return coalesce(
        *(
            when(text.rlike(rf"\A(?:{regex})\z"), name)
            for name, regex in DATE_FORMATS.items()
        )
    )


def parse_timestamp(text: Column, format_name: Column) -> Column:
    """Parse ``text`` using the format from ``detect_date_format``; null for an invalid date.

    Timestamps without an offset are interpreted as UTC.
    """
    offset = when(
        format_name == "iso", regexp_substr(text, lit(rf"{_OFFSET_PATTERN}\z"))
    )
    offset_minutes = when(offset.startswith("-"), -1).otherwise(1) * (
        offset.substr(2, 2).cast("bigint") * 60 + offset.substr(5, 2).cast("bigint")
    )
    local_text = when(format_name == "date", concat(text, lit(" 00:00:00"))).otherwise(
        regexp_replace(text, rf"(Z|{_OFFSET_PATTERN})\z", "")
    )
    local_us = unix_micros(concat(local_text, lit("Z")).try_cast("timestamp"))
    parsed = timestamp_micros(
        local_us - coalesce(offset_minutes, lit(0)) * 60 * SECOND_US
    )
    return when(
        format_name == "epoch_millis", timestamp_millis(text.try_cast("bigint"))
    ).when(format_name.isNotNull(), parsed)
