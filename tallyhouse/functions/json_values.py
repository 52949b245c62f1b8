"""Typed JSON accessors. A type mismatch returns null instead of coercing the value."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    is_variant_null,
    lit,
    map_contains_key,
    rlike,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.functions.logic import bind


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key instead of treating the JSON as malformed.

    This is a session-level setting, so apply it to the session of every DataFrame being parsed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column | str) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped as ``[text, checksum]`` and accepted only if the second element is that checksum.
    """
    checksum = xxhash64(text)

    def unwrap(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        return when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))

    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    return bind(try_parse_json(wrapped), unwrap)


def parse_object(text: Column | str) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON object."""
    return when(rlike(text, lit(r"\A\s*\{")), parse_json(text))


def member(value: Column | str, *keys: str) -> Column:
    """Extract the variant at a path of object keys; null if any key is missing."""
    path = "".join(f'["{key}"]' if "'" in key else f"['{key}']" for key in keys)
    return try_variant_get(value, f"${path}", "variant")


def members(value: Column) -> Column:
    """Convert a JSON object to a map of key to variant; null for other types."""
    return try_variant_get(value, "$", "map<string, variant>")


def elements(value: Column) -> Column:
    """Convert a JSON array to an array of variants; null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_absent(value: Column) -> Column:
    """Check whether the value is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")


def as_string(value: Column) -> Column:
    return _cast_if_type(value, "STRING", "string")


def as_boolean(value: Column) -> Column:
    return _cast_if_type(value, "BOOLEAN", "boolean")


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Cast an integer literal (no fraction or exponent) to ``sql_type`` if it fits."""
    return _cast_if_type(value, "BIGINT", sql_type)


def as_number(value: Column, sql_type: str = "double") -> Column:
    """Cast any JSON number to ``sql_type`` if it fits. Decimal types round half up."""
    return when(is_number(value), try_variant_get(value, "$", sql_type))


def coerce_integer(value: Column) -> Column:
    """Coerce a value such as ``24``, ``24.0`` or a digit-only string to a 32-bit integer."""
    text = as_string(value)
    integer = as_number(value, "int")
    is_integral = as_number(value, "decimal(38,28)") == integer
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int")).when(
        is_integral, integer
    )


def coerce_boolean(value: Column) -> Column:
    """Coerce a JSON boolean, or the string ``yes`` or ``no``, to a boolean."""
    text = as_string(value)
    return when(text.isin("yes", "no"), text == "yes").otherwise(as_boolean(value))


def has_text(value: Column, text: str) -> Column:
    """Check whether ``text`` equals the string value, a string array element or an object key."""
    return coalesce(
        as_string(value) == text,
        exists(elements(value), lambda element: as_string(element).eqNullSafe(text)),
        map_contains_key(members(value), text),
        lit(False),
    )


def _cast_if_type(value: Column, variant_type: str, sql_type: str) -> Column:
    return when(
        schema_of_variant(value) == variant_type, try_variant_get(value, "$", sql_type)
    )
