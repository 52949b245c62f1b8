"""Bucket aggregations over order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import utc_date
from tallyhouse.jobs.common import job
from tallyhouse.jobs.shop.inputs import load_enriched_order_items
from tallyhouse.operators import buckets
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.paging import paginate
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.summaries import approx_distinct
from tallyhouse.operators.windows import lag, moving_average, row_number, with_windows
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.tables import load_table

PRICE_RANGES = [
    (None, 100),
    (100, 500),
    (500, 1500),
    (None, 1500),
    (1500, None),
    (100_000, None),
]

_MONEY_TYPE = "decimal(30,2)"


@job
def category_revenue(
    spark: SparkSession, data_dir: str, *, categories: int = 10, countries: int = 3
) -> DataFrame:
    """Return revenue for the top categories by item count and each one's top shipping countries."""
    items = load_enriched_order_items(
        spark, data_dir, ["category"], ["shipping_country"], how="left"
    )
    subtotals = materialize(
        items.groupBy("category", "shipping_country").agg(
            count("*").alias("doc_count"),
            _revenue().alias("revenue"),
            F.sum("unit_price").alias("prices"),
        )
    )
    item_count = F.sum("doc_count")
    revenue = F.sum("revenue").cast(_MONEY_TYPE)
    top_categories = buckets.top_terms(
        subtotals,
        "category",
        categories,
        doc_count=item_count,
        category_revenue=revenue,
        avg_price=F.sum("prices").cast("double") / item_count,
    ).withColumnsRenamed({"rank": "category_rank", "doc_count": "category_items"})
    top_countries = buckets.top_terms(
        subtotals,
        "shipping_country",
        countries,
        ["category"],
        doc_count=item_count,
        country_revenue=revenue,
    )
    return top_categories.join(top_countries, "category", "left").select(
        "category",
        "shipping_country",
        "category_rank",
        "category_items",
        "category_revenue",
        "avg_price",
        col("doc_count").alias("country_items"),
        "country_revenue",
    )


@job
def weekly_revenue_trend(
    spark: SparkSession, data_dir: str, *, width: int = 4
) -> DataFrame:
    """Return weekly revenue with its change, moving average and rank, including empty weeks."""
    items = load_enriched_order_items(spark, data_dir, order=["order_date"])
    weekly_totals = buckets.date_histogram(
        items, utc_date("order_date"), "week", revenue=_revenue()
    )
    trend = with_windows(
        materialize(
            weekly_totals.toDF("week_start", "item_count", "revenue").fillna(0)
        ),
        [],
        ["week_start"],
        previous=lag("revenue"),
        moving_avg=moving_average("revenue", width),
    )
    return with_windows(
        trend, [], [desc("revenue"), "week_start"], place=row_number()
    ).select(
        "week_start",
        "item_count",
        "revenue",
        (col("revenue") - col("previous")).cast(_MONEY_TYPE).alias("revenue_change"),
        "moving_avg",
        col("place").cast("int").alias("revenue_rank"),
    )


@job
def price_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item count and revenue per unit price range; items count in every matching range."""
    price = col("unit_price")
    ranges = buckets.range_buckets(
        load_table(spark, data_dir, "order_items"),
        price,
        PRICE_RANGES,
        revenue=_revenue(),
        min_price=F.min(price),
        max_price=F.max(price),
    )
    renamed = ranges.withColumnsRenamed(
        {"bucket": "price_range", "doc_count": "item_count"}
    )
    return renamed.fillna(0, ["revenue"])


@job
def top_items_of_top_products(
    spark: SparkSession, data_dir: str, *, products: int = 3, hits: int = 2
) -> DataFrame:
    """Return the highest-priced order items for each of the most frequently ordered products."""
    items = load_table(spark, data_dir, "order_items")
    top_items = buckets.top_hits(
        items, "product_id", products, [desc("unit_price"), "item_id"], hits
    )
    return top_items.select(
        "product_id",
        "hit_rank",
        col("rank").alias("product_rank"),
        col("doc_count").alias("item_count"),
        "item_id",
        "order_id",
        "unit_price",
    )


@job
def composite_bucket_pages(
    spark: SparkSession, data_dir: str, *, size: int = 100
) -> DataFrame:
    """Count order items per product name and category, paginated in key order.

    Use ``paging.get_page_after`` to fetch a single page given the last key of the previous page.
    """
    keys = ["product_name", "category"]
    product_counts = (
        load_table(spark, data_dir, "order_items").groupBy("product_id").count()
    )
    composite_buckets = (
        product_counts.join(load_table(spark, data_dir, "products"), "product_id")
        .filter(col("category").isNotNull())
        .groupBy(keys)
        .agg(F.sum("count").alias("item_count"))
    )
    return paginate(composite_buckets, keys, size)


@job
def sorted_product_buckets(
    spark: SparkSession, data_dir: str, *, offset: int = 5, size: int = 10
) -> DataFrame:
    """Return a page of products per category by descending revenue, and one by ascending units."""
    categories = (
        load_table(spark, data_dir, "products")
        .select("product_id", "category")
        .dropna()
    )
    product_sales = materialize(
        load_table(spark, data_dir, "order_items")
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            F.sum("quantity").alias("units"),
            _revenue().alias("revenue"),
        )
        .join(categories, "product_id")
    )
    return union_all(
        buckets.sort_buckets(
            product_sales, [sort_key, "product_id"], offset, size, ["category"]
        ).select(
            lit(metric).alias("sort_metric"),
            "category",
            col("position").cast("int"),
            *product_sales.drop("category").columns,
            "bucket_count",
        )
        for metric, sort_key in {"revenue": desc("revenue"), "units": "units"}.items()
    )


@job
def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item count and approximate distinct customer count per category."""
    return (
        load_enriched_order_items(
            spark, data_dir, product=["category"], order=["user_id"]
        )
        .filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("item_count"),
            approx_distinct("user_id").alias("unique_customers"),
        )
    )


def _revenue() -> Column:
    return F.sum(col("unit_price") * col("quantity")).cast(_MONEY_TYPE)
