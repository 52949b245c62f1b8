"""Bounded-size summaries that can be merged without rescanning the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

#: A sketch has 2 ** HLL_PRECISION registers: at most 16 kB, with a standard error of 0.8%.
HLL_PRECISION = 14


def approx_distinct(value: Column | str, precision: int = HLL_PRECISION) -> Column:
    """Estimate the distinct count of an integer or string column using HyperLogLog."""
    return hll_sketch_estimate(hll_sketch_agg(value, precision))


def summarize(
    df: DataFrame, keys: Sequence[str], measure: str, entity: str
) -> DataFrame:
    """Aggregate each group into ``row_count``, the ``total``, ``lowest`` and ``highest`` of
    ``measure``, and ``entities``, a HyperLogLog sketch of the ``entity`` values."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.sum(measure).alias("total"),
        F.min(measure).alias("lowest"),
        F.max(measure).alias("highest"),
        hll_sketch_agg(entity, HLL_PRECISION).alias("entities"),
    )


def merge_summaries(summaries_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Roll summaries up to a coarser grain, or merge them across loads."""
    return summaries_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total").alias("total"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        hll_union_agg("entities").alias("entities"),
    )
