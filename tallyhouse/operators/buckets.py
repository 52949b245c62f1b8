"""Bucket aggregations. Each returns ``doc_count`` and the named ``metrics`` per bucket.

For pre-aggregated input, pass the sum of the counts as the ``doc_count`` metric.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.ranges import covers
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.slicing import Order, desc
from tallyhouse.operators.windows import top_per_group
from tallyhouse.plans.lineage import materialize

Bound = int | Decimal | None
CalendarUnit = Literal["day", "week", "month", "year"]


def top_terms(
    df: DataFrame,
    field: str,
    size: int,
    /,
    within: Sequence[str] = (),
    **metrics: Column,
) -> DataFrame:
    """Return the ``size`` most frequent non-null values of ``field`` in each ``within`` group.

    Counts are exact. ``rank`` starts at 1, with ties broken by value. If the field is an array,
    a row counts once for each distinct element.
    """
    if isinstance(df.schema[field].dataType, ArrayType):
        df = df.withColumn(field, explode(array_distinct(field)))
    buckets = _aggregate(df.filter(col(field).isNotNull()), [*within, field], metrics)
    return top_per_group(buckets, within, [desc("doc_count"), field], size, rank="rank")


def top_hits(
    df: DataFrame, field: str, bucket_count: int, order: Order, size: int
) -> DataFrame:
    """Return the top ``size`` rows of each ``top_terms`` bucket, ranked in ``hit_rank``."""
    top_buckets = broadcast(
        top_terms(df, field, bucket_count)
    )  # At most bucket_count rows.
    return top_per_group(
        df.join(top_buckets, field), [field], order, size, rank="hit_rank"
    )


def sort_buckets(
    buckets: DataFrame, order: Order, offset: int, size: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return a page of ``buckets`` sorted by ``order``, per parent bucket ``within`` or globally.

    ``position`` is the 1-based rank before ``offset`` is applied, and ``bucket_count`` is the
    parent's total number of buckets. ``buckets`` is read twice.
    """
    top_buckets = top_per_group(buckets, within, order, offset + size, rank="position")
    page = top_buckets.filter(col("position") > offset)
    counts = buckets.groupBy(*within).agg(count("*").alias("bucket_count"))
    if within:
        return lookup_join(page, counts, within)
    return page.withColumn("bucket_count", counts.scalar())


def date_histogram(
    df: DataFrame, day: Column, unit: CalendarUnit, /, **metrics: Column
) -> DataFrame:
    """Aggregate by calendar ``bucket``, filling gaps between the first and last non-empty buckets.

    Weeks start on Monday and rows with a null ``day`` are skipped. Empty buckets have null metrics.
    """
    bucket_start = day if unit == "day" else trunc(day, unit)
    bucketed_df = df.withColumn("bucket", bucket_start).filter(
        col("bucket").isNotNull()
    )
    buckets = materialize(_aggregate(bucketed_df, ["bucket"], metrics))
    date_range = sequence(F.min("bucket"), F.max("bucket"), expr(f"INTERVAL 1 {unit}"))
    date_spine = buckets.agg(date_range.alias("span")).select(
        explode("span").alias("bucket")
    )
    return date_spine.join(buckets, "bucket", "left").fillna(0, ["doc_count"])


def range_buckets(
    df: DataFrame,
    value: Column,
    ranges: Sequence[tuple[Bound, Bound]],
    /,
    **metrics: Column,
) -> DataFrame:
    """Aggregate by half-open range, with ``bucket`` labels such as ``100-500`` or ``*-100``.

    Ranges may overlap, and None is unbounded. Empty ranges have null metrics.
    """
    ranges_by_label = {
        "-".join("*" if bound is None else str(bound) for bound in bounds): bounds
        for bounds in ranges
    }
    matching_labels = [
        when(covers(lit(lo), lit(hi), value), label)
        for label, (lo, hi) in ranges_by_label.items()
    ]
    bucketed_df = df.withColumn("bucket", explode(array(*matching_labels))).dropna(
        subset=["bucket"]
    )
    labels = df.sparkSession.tvf.explode(lit(list(ranges_by_label))).toDF("bucket")
    buckets = _aggregate(bucketed_df, ["bucket"], metrics)
    return labels.join(buckets, "bucket", "left").fillna(0, ["doc_count"])


def _aggregate(
    df: DataFrame, keys: Sequence[str], metrics: dict[str, Column]
) -> DataFrame:
    metrics = {"doc_count": count("*")} | metrics
    return df.groupBy(*keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
