"""Exact arithmetic, strict number parsing and human-readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    conv,
    isnan,
    lit,
    lpad,
    pmod,
    shiftright,
    substring_index,
    try_divide,
    try_mod,
    when,
)

# Size units in increasing powers of 1024.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def widen_to_decimal(number: Column | str) -> Column:
    """Cast a 64-bit integer to decimal to avoid overflow in sums and products."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(20,0)")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, rounding half up to two decimal places; null on division by zero.

    Decimal division already rounds its result, and double rounding can be off by 0.01, so the
    rounding uses integer arithmetic.
    """
    dividend, divisor = (
        F.abs(col.cast("decimal(32,0)")) for col in (numerator, denominator)
    )
    scaled = dividend * 200 + divisor
    hundredths = try_divide(scaled - try_mod(scaled, divisor * 2), divisor * 2)
    signed = when((numerator < 0) == (denominator < 0), hundredths).otherwise(
        -hundredths
    )
    return (signed / 100).cast("decimal(24,2)")


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return try_divide(part.cast("double") * 100, total.cast("double"))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide an integer by a positive ``divisor``, rounding towards negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def ceil_div(number: Column, divisor: int) -> Column:
    """Divide an integer by a positive ``divisor``, rounding towards positive infinity."""
    return -floor_div(-number, divisor)


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is finite; false for null, NaN and infinite values."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign followed by up to 18 digits; null for any other text."""
    return when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_bigint(text: Column) -> Column:
    """Parse an optional minus sign followed by digits; null if invalid or too large for 64 bits."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_log_position(text: Column) -> Column:
    """Parse a hex log sequence number such as ``16/B374D848`` to a byte offset; null if invalid.

    Subtracting two positions gives replica lag or checkpoint age in bytes.
    """
    hex_parts = (lpad(substring_index(text, "/", side), 8, "0") for side in (1, -1))
    is_valid = text.rlike(r"\A\p{XDigit}{1,8}/\p{XDigit}{1,8}\z")
    return when(is_valid, widen_to_decimal(conv(concat(*hex_parts), 16, 10)))


def readable_size(size_bytes: Column) -> Column:
    """Format a byte count, e.g. ``16 kB``, in the largest unit giving a value of at least ten."""
    text = concat(size_bytes.cast("string"), lit(f" {SIZE_UNITS[0]}"))
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        half_units = shiftright(size_bytes, 10 * power - 1)
        formatted = concat(
            shiftright(half_units + 1, 1).cast("string"), lit(f" {unit}")
        )
        text = when(size_bytes >= 10 * 1024**power, formatted).otherwise(text)
    return text


def classify_by_threshold(
    value: Column, thresholds: dict[str, float], otherwise: str | None = None
) -> Column:
    """Return the label of the highest threshold that ``value`` strictly exceeds."""
    result = lit(otherwise).cast("string")
    for label, threshold in sorted(thresholds.items(), key=lambda item: item[1]):
        result = when((value > threshold) & ~isnan(value), label).otherwise(result)
    return result
