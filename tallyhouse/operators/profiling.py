"""Column statistics for choosing indexes, sort orders and routing keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    md5,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallyhouse.operators.buckets import top_terms

GOOD_SELECTIVITY = 0.1
POOR_SELECTIVITY = 0.01


def selectivity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and rate each column's selectivity (exact distinct count / row count)."""

    def column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )

    distinct_ratio = try_divide("distinct_count", "row_count")
    rating = (
        when(distinct_ratio > GOOD_SELECTIVITY, "good")
        .when(distinct_ratio < POOR_SELECTIVITY, "poor")
        .otherwise("fair")
    )
    return (
        df.agg(array(*map(column_stats, columns)).alias("columns"))
        .select(inline("columns"))
        .withColumns({"selectivity": distinct_ratio, "verdict": rating})
    )


def build_equal_height_histograms(
    df: DataFrame, num_buckets: int, accuracy: int = 1_000
) -> DataFrame:
    """Build histograms from (``column_name``, ``value``) rows, with one row per column and bucket.

    Each ``upper_bound`` is an actual column value with a relative rank error of at most
    1 / ``accuracy``. The last bound, the counts and ``most_common`` are exact.
    """
    inner_quantiles = [bucket / num_buckets for bucket in range(1, num_buckets)]
    bounds = array_append(
        percentile_approx("value", inner_quantiles, accuracy), F.max("value")
    )
    profiles_df = df.groupBy("column_name").agg(
        bounds.alias("bounds"),
        count("value").alias("value_count"),
        count_if(col("value").isNull()).alias("null_count"),
    )
    modes_df = top_terms(df, "value", 1, within=["column_name"])
    return (
        profiles_df.join(modes_df, "column_name")
        .select(
            "column_name",
            posexplode("bounds").alias("bucket", "upper_bound"),
            "value_count",
            "null_count",
            col("value").alias("most_common"),
        )
        .withColumn("bucket", col("bucket") + 1)
    )


def compute_shard_loads(
    df: DataFrame, routing_columns: Sequence[str], num_shards: int
) -> DataFrame:
    """Count the rows in each non-empty ``shard`` for every candidate ``routing`` column.

    ``skew`` is the shard's row count divided by the mean. Shards are assigned by MD5 hash so that
    other systems can reproduce the assignment.
    """
    routing_df = df.select(*(col(name).cast("string") for name in routing_columns))
    shard = (conv(md5("value").substr(1, 8), 16, 10).cast("bigint") % num_shards).cast(
        "int"
    )
    mean_rows = df.agg(count("*") / num_shards).scalar()
    return (
        routing_df.unpivot([], list(routing_columns), "routing", "value")
        .groupBy("routing", shard.alias("shard"))
        .agg(count("*").alias("row_count"))
        .withColumn("skew", col("row_count") / mean_rows)
    )
