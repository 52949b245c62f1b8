"""Load order items enriched with product and order columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.tables import load_table


def load_enriched_order_items(
    spark: SparkSession,
    data_dir: str,
    product: Sequence[str] = (),
    order: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Load order items joined with the requested ``product`` and ``order`` columns.

    Both joins are salted to handle skew: one product or order may have a large share of the items.
    """
    joined = items = load_table(spark, data_dir, "order_items")
    join_specs = [
        ("products", "product_id", product),
        ("shop_orders", "order_id", order),
    ]
    for table_name, join_key, columns in join_specs:
        if columns:
            parent = load_table(spark, data_dir, table_name).select(join_key, *columns)
            joined = salted_join(
                joined, parent, [join_key], how, spread_by="item_id", keys_like=items
            )
    return joined
