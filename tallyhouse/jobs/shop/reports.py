"""Reports on users and their orders.

Orders are aggregated per user before joining to users, so high-volume buyers do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from tallyhouse.functions.numbers import percent_of
from tallyhouse.jobs.common import job
from tallyhouse.operators import windows
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.slicing import desc
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.tables import load_table

NEWEST_FIRST = (desc("order_date"), desc("order_id"))

_MONEY_TYPE = "decimal(20,2)"


@job
def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order count, total spend and last order date.

    Also registers the result as the ``user_order_summary`` temporary view.
    """
    users = load_table(spark, data_dir, "app_users")
    summary = users.join(
        _compute_user_totals(spark, data_dir), "user_id", "left"
    ).select(
        "user_id",
        "username",
        "email",
        coalesce("orders", lit(0)).alias("total_orders"),
        coalesce("spend", lit(0)).cast(_MONEY_TYPE).alias("total_spent"),
        "last_order_date",
    )
    summary.createOrReplaceTempView("user_order_summary")
    return spark.table("user_order_summary")


@job
def orders_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's orders, numbered newest first, with item counts and product IDs.

    Also registers a table function for single-user lookups: ``SELECT * FROM orders_of_user(42)``.
    """
    orders = load_table(spark, data_dir, "shop_orders")
    items = load_table(spark, data_dir, "order_items")
    ranked_orders = windows.with_windows(
        orders, ["user_id"], NEWEST_FIRST, position=windows.row_number()
    ).select("order_id", "user_id", "position", "order_date", "total_amount", "status")

    def with_item_summary(order_items: DataFrame, join_keys: list[str]) -> DataFrame:
        product_ids = sort_array(collect_list(struct("item_id", "product_id")))[
            "product_id"
        ]
        item_summary = order_items.groupBy(join_keys).agg(
            count("*").alias("item_count"),
            array_join(product_ids.cast("array<string>"), ",").alias("product_ids"),
        )
        return ranked_orders.join(item_summary, join_keys, "left").fillna(
            0, ["item_count"]
        )

    # For the view, add user_id to the items first so a user filter pushes below the aggregation.
    user_items = items.join(orders.select("order_id", "user_id"), "order_id")
    with_item_summary(user_items, ["order_id", "user_id"]).createOrReplaceTempView(
        "orders_of_users"
    )
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION orders_of_user(wanted_user BIGINT) RETURNS TABLE
        RETURN SELECT * FROM orders_of_users WHERE user_id = wanted_user
    """)
    return with_item_summary(items, ["order_id"])


@job
def active_user_large_orders(
    spark: SparkSession, data_dir: str, *, above: int = 100
) -> DataFrame:
    """Return active users' orders whose total amount exceeds ``above``."""
    users = load_table(spark, data_dir, "app_users").filter(col("status") == "active")
    orders = load_table(spark, data_dir, "shop_orders").filter(
        col("total_amount") > above
    )
    usernames = users.select("user_id", "username")
    joined = salted_join(orders, usernames, ["user_id"], spread_by="order_id")
    return joined.select("order_id", "username", "total_amount")


@job
def spend_by_user_status(
    spark: SparkSession, data_dir: str, *, above: int = 100
) -> DataFrame:
    """Return order count, spend and spend share per user status whose spend exceeds ``above``."""
    overall_spend = (
        load_table(spark, data_dir, "shop_orders").agg(F.sum("total_amount")).scalar()
    )
    return (
        _compute_user_totals(spark, data_dir)
        .join(load_table(spark, data_dir, "app_users"), "user_id")
        .groupBy("status")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("spend").cast(_MONEY_TYPE).alias("total_spend"),
        )
        .filter(col("total_spend") > above)
        .withColumn("spend_pct", percent_of(col("total_spend"), overall_spend))
    )


@job
def user_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users with at least one order by total spend; ties share a rank."""
    users = load_table(spark, data_dir, "app_users")
    buyers = _compute_user_totals(spark, data_dir).join(users, "user_id")
    user_spend = materialize(buyers.select("user_id", "username", "spend"))
    return windows.with_rank(user_spend, [], [desc("spend")], "spend_rank")


@job
def latest_order_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order for each user. Orders with a null date rank last."""
    orders = load_table(spark, data_dir, "shop_orders")
    latest = windows.first_per_group(orders, ["user_id"], NEWEST_FIRST)
    return latest.select("user_id", "order_id", "order_date", "total_amount")


@job
def order_history_windows(
    spark: SparkSession, data_dir: str, *, width: int = 3
) -> DataFrame:
    """Compute row number, previous amount, next date and moving average over each user's orders."""
    window_functions = {
        "order_no": windows.row_number(),
        "previous_amount": windows.lag("total_amount"),
        "next_order_date": windows.lead("order_date"),
        "moving_avg": windows.moving_average("total_amount", width),
    }
    orders = load_table(spark, data_dir, "shop_orders")
    history = windows.with_windows(
        orders, ["user_id"], ["order_date", "order_id"], **window_functions
    )
    return history.select("order_id", "user_id", *window_functions)


def _compute_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_table(spark, data_dir, "shop_orders")
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("spend"),
            F.max("order_date").alias("last_order_date"),
        )
    )
