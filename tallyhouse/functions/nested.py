"""Predicates on arrays, including arrays of nested objects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    exists,
    size,
)

from tallyhouse.functions.logic import all_of, is_true

ChildPredicate = Callable[[Column], Column]


def nested_match(children: Column | str, *predicates: ChildPredicate) -> Column:
    """Check whether at least one child satisfies all of the predicates."""
    return is_true(
        exists(children, lambda child: all_of(pred(child) for pred in predicates))
    )


def flattened_match(children: Column | str, *predicates: ChildPredicate) -> Column:
    """Check whether each predicate is satisfied by some child, not necessarily the same one."""
    return all_of(nested_match(children, pred) for pred in predicates)


def contains_all(values: Column, required: Column) -> Column:
    """Check whether ``values`` has all non-null ``required`` items. Null arrays count as empty."""
    missing = array_except(array_compact(required), coalesce(values, array()))
    return required.isNull() | (size(missing) == 0)
