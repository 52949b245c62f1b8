"""Helpers for combining conditions and expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, transform


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return functools.reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches.
    """
    return transform(array(value), lambda bound: body(bound))[0]
