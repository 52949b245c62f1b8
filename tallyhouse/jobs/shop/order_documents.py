"""Denormalize the shop tables into nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyhouse.changes.log import filter_row_changes
from tallyhouse.changes.replay import deciding_changes
from tallyhouse.documents.denormalized import DenormalizedStore
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.jobs.shop.inputs import load_enriched_order_items
from tallyhouse.jobs.shop.reports import NEWEST_FIRST
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.nesting import NESTING_LIMIT, nest_top_children, nest_children
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table


@job
def denormalize_order_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    nesting_limit: int = NESTING_LIMIT,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one document per order with its customer name and nested items.

    Orders with more than ``nesting_limit`` items go to the ``outcome=too_many_items`` partition.
    """
    documents = _build_order_documents(spark, data_dir, nesting_limit).withColumn(
        "outcome",
        when(col("excess_children").isNull(), "nested").otherwise("too_many_items"),
    )
    path = f"{resolve_output_dir(spark, out_dir, 'order-documents')}/order_documents"
    nested = publish(documents, path, ["outcome"]).filter(col("outcome") == "nested")
    return nested.select("order_id", "customer_name", "total", "items")


@job
def reindex_stale_documents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the order documents, then refresh stale customer names from the change log.

    Returns the updated documents with their previous customer name. Orders that exceed the
    nesting limit are written to ``too_many_items``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "reindexed-orders")
    orders = materialize(_build_order_documents(spark, data_dir, NESTING_LIMIT))
    is_nested = col("excess_children").isNull()
    publish(orders.filter(~is_nested).drop("items"), f"{out_dir}/too_many_items")
    documents = orders.filter(is_nested).drop("excess_children")
    store = DenormalizedStore(
        f"{out_dir}/order_documents", documents, "order_id", "customer_name"
    )

    changes = filter_row_changes(load_table(spark, data_dir, "change_log"), "app_users")
    customer_name = when(col("op") != "delete", col("new_row.username")).alias(
        "customer_name"
    )
    store.refresh(
        deciding_changes(changes).select(col("row_id").alias("user_id"), customer_name)
    )
    return store.replacements().select(
        "order_id", "user_id", "old_customer_name", "customer_name", "total", "items"
    )


@job
def embed_recent_orders(
    spark: SparkSession, data_dir: str, *, size: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Write one document per user, embedding only their latest ``size`` orders."""
    documents = nest_top_children(
        load_table(spark, data_dir, "app_users").select("user_id", "username"),
        load_table(spark, data_dir, "shop_orders"),
        on="user_id",
        name="recent_orders",
        element=struct("order_id", col("total_amount").alias("total"), "order_date"),
        order=NEWEST_FIRST,
        size=size,
    )
    return publish(
        documents,
        f"{resolve_output_dir(spark, out_dir, 'user-documents')}/user_documents",
    )


def _build_order_documents(
    spark: SparkSession, data_dir: str, nesting_limit: int
) -> DataFrame:
    items = load_enriched_order_items(
        spark, data_dir, product=["product_name"], how="left"
    )
    item_struct = struct(
        "item_id",
        col("product_name").alias("product"),
        col("quantity").alias("qty"),
        col("unit_price").alias("price"),
    )
    users = load_table(spark, data_dir, "app_users").select("user_id", "username")
    orders = load_table(spark, data_dir, "shop_orders")
    order_headers = (
        salted_join(orders, users, ["user_id"], "left", spread_by="order_id")
        .select("order_id", "user_id", "username", "total_amount")
        .toDF("order_id", "user_id", "customer_name", "total")
    )
    return nest_children(
        order_headers, items, "order_id", "items", item_struct, nesting_limit
    )
