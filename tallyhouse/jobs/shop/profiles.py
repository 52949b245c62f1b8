"""Column profiling for the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.jobs.common import job
from tallyhouse.operators.buckets import top_terms
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profiling import (
    build_equal_height_histograms,
    selectivity,
    compute_shard_loads,
)
from tallyhouse.sources.tables import load_table

INDEX_CANDIDATES = (
    "username email first_name last_name created_at status age country_code".split()
)
NUMERIC_COLUMNS = {
    "shop_orders": ["total_amount"],
    "order_items": ["unit_price", "quantity"],
    "app_users": ["age"],
}


@job
def column_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selectivity of each candidate index column in the user table."""
    return selectivity(load_table(spark, data_dir, "app_users"), INDEX_CANDIDATES)


@job
def column_histograms(
    spark: SparkSession, data_dir: str, *, buckets: int = 10
) -> DataFrame:
    """Compute equal-height histograms, null counts and most common values for numeric columns."""
    values = union_all(
        load_table(spark, data_dir, table)
        .select(*(col(name).cast("decimal(12,2)") for name in columns))
        .unpivot([], columns, "column_name", "value")
        for table, columns in NUMERIC_COLUMNS.items()
    )
    return build_equal_height_histograms(values, buckets)


@job
def shard_routing_skew(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Compare shard skew when orders are routed by ``order_id`` versus ``user_id``."""
    return compute_shard_loads(
        load_table(spark, data_dir, "shop_orders"), ["order_id", "user_id"], shards
    )


@job
def top_tags_per_category(
    spark: SparkSession, data_dir: str, *, size: int = 5
) -> DataFrame:
    """Return each category's top tags by product count, with their price range."""
    products = load_table(spark, data_dir, "products").withColumnRenamed("tags", "tag")
    top_tags = top_terms(
        products,
        "tag",
        size,
        ["category"],
        min_price=F.min("price"),
        max_price=F.max("price"),
    )
    product_count = col("doc_count").alias("product_count")
    return top_tags.select(
        "category", "tag", "rank", product_count, "min_price", "max_price"
    )
