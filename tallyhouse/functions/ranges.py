"""Predicates on half-open ranges ``[lo, hi)``, where a null bound means unbounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit


def is_nonempty(lo: Column, hi: Column) -> Column:
    """Check whether the range contains at least one point."""
    return coalesce(lo < hi, lit(True))


def overlaps(lo: Column, hi: Column, other_lo: Column, other_hi: Column) -> Column:
    """Check whether two ranges overlap. Adjacent ranges do not."""
    return is_nonempty(greatest(lo, other_lo), least(hi, other_hi))


def covers(lo: Column, hi: Column, point: Column) -> Column:
    """Check whether the range contains ``point``; false for a null point."""
    return (
        point.isNotNull() & (lo.isNull() | (lo <= point)) & (hi.isNull() | (point < hi))
    )
