"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
)

from tallyhouse.functions.logic import bind

#: Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(text, lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by stride doubling; appending would take quadratic time."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        last_level = floor(log2(greatest(size(values), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_level), values, scan_step)

    return bind(numbers, scan)
