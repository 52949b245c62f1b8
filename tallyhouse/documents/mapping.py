"""Validate JSON documents against strict mappings of allowed fields and types."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    exists,
    forall,
    lit,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions import json_values as js
from tallyhouse.functions.dates import detect_date_format, parse_timestamp
from tallyhouse.functions.logic import all_of, any_of, bind, is_true

ACCEPTED = "accepted"


class FieldType(ABC):
    """Base class for validating and parsing a JSON value stored as a variant."""

    @abstractmethod
    def read(self, value: Column) -> Column:
        """Return the typed value, or null if it is missing or does not match this type."""

    def fits(self, value: Column) -> Column:
        """Return whether a non-null value matches this type."""
        return self.read(value).isNotNull()

    def has_unknown_member(self, value: Column) -> Column:
        return lit(False)

    def allows(self, value: Column) -> Column:
        """Return whether a value is valid. All fields are optional and accept JSON null."""
        return bind(value, lambda bound: js.is_absent(bound) | self.fits(bound))


class Text(FieldType):
    def read(self, value: Column) -> Column:
        return js.as_string(value)


@dataclass(frozen=True)
class Integer(FieldType):
    """A number with no fraction or exponent, within the range of ``sql_type``."""

    sql_type: str = "int"

    def read(self, value: Column) -> Column:
        return js.as_integer(value, self.sql_type)


class Money(FieldType):
    """A number with an absolute value below one billion, rounded half up to cents."""

    def read(self, value: Column) -> Column:
        return js.as_number(value, "decimal(12,2)")

    def fits(self, value: Column) -> Column:
        return js.as_number(value, "decimal(38,29)").isNotNull()


class Timestamp(FieldType):
    """A timestamp given as a string or number. Unsupported date formats parse to null."""

    def read(self, value: Column) -> Column:
        def parse(text: Column) -> Column:
            return bind(
                detect_date_format(text),
                lambda format_name: parse_timestamp(text, format_name),
            )

        return bind(_date_text(value), parse)

    def fits(self, value: Column) -> Column:
        return js.as_string(value).isNotNull() | js.is_number(value)


@dataclass(frozen=True)
class Record(FieldType):
    """A JSON object that may contain only the declared fields."""

    fields: Mapping[str, FieldType]

    def read(self, value: Column) -> Column:
        typed_fields = (
            bind(js.member(value, name), field_type.read).alias(name)
            for name, field_type in self.fields.items()
        )
        return when(js.is_object(value), struct(*typed_fields))

    def fits(self, value: Column) -> Column:
        field_checks = (
            field_type.allows(js.member(value, name))
            for name, field_type in self.fields.items()
        )
        return js.is_object(value) & all_of(field_checks)

    def has_unknown_member(self, value: Column) -> Column:
        unknown_fields = array_except(
            map_keys(js.members(value)), lit(list(self.fields))
        )
        return is_true(size(unknown_fields) > 0) | any_of(
            field_type.has_unknown_member(js.member(value, name))
            for name, field_type in self.fields.items()
        )


@dataclass(frozen=True)
class ListOf(FieldType):
    element: FieldType

    def read(self, value: Column) -> Column:
        return transform(js.elements(value), self.element.read)

    def fits(self, value: Column) -> Column:
        return is_true(forall(js.elements(value), self.element.allows))

    def has_unknown_member(self, value: Column) -> Column:
        return is_true(exists(js.elements(value), self.element.has_unknown_member))


def apply_mapping(documents: DataFrame, mapping: Record) -> DataFrame:
    """Replace the ``content`` variant with a validation ``outcome`` and typed columns.

    The outcome is the first match among ``malformed`` (null content), ``unknown_field``,
    ``wrong_type`` and ``ACCEPTED``. The typed columns are null unless the document is accepted.
    """
    content = col("content")
    outcome = (
        when(content.isNull(), "malformed")
        .when(mapping.has_unknown_member(content), "unknown_field")
        .when(~mapping.fits(content), "wrong_type")
        .otherwise(ACCEPTED)
    )
    return (
        documents.withColumn("outcome", outcome)
        .withColumn("content", when(col("outcome") == ACCEPTED, mapping.read(content)))
        .select("*", "content.*")
        .drop("content")
    )


def normalize_dates(documents: DataFrame, field_name: str) -> DataFrame:
    """Extract ``field_name`` from ``content`` as a timestamp, with its detected ``date_format``.

    The format is ``missing`` for an absent value and ``invalid`` for one that cannot be parsed.
    """
    value = js.member("content", field_name)
    text = col("_text")
    format_name = col("date_format")
    parse_error = when(js.is_absent(value), "missing").when(
        col(field_name).isNull(), "invalid"
    )
    return (
        documents.withColumn("_text", _date_text(value))
        .withColumn("date_format", detect_date_format(text))
        .withColumn(field_name, parse_timestamp(text, format_name))
        .withColumn("date_format", parse_error.otherwise(format_name))
        .drop("_text")
    )


def _date_text(value: Column) -> Column:
    return coalesce(js.as_string(value), js.as_integer(value).cast("string"))
