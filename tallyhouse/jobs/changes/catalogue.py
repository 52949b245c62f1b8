"""Update the product catalogue from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tallyhouse.changes.key_changes import split_key_changes, unusable_changes
from tallyhouse.changes.replay import apply_changes
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table


@job
def apply_key_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the catalogue, including updates to a product's primary key.

    The log is written to ``split_changes`` with each key update split into a delete and an insert.
    Changes that cannot be applied are written to ``unusable_changes``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "current-products")
    log = load_table(spark, data_dir, "product_changes")
    publish(unusable_changes(log), f"{out_dir}/unusable_changes")
    changes = publish(split_key_changes(log), f"{out_dir}/split_changes")

    products = load_table(spark, data_dir, "products").withColumn(
        "moved_from", lit(None)
    )
    changes_with_old_key = changes.withColumn(
        "new_row", struct("new_row.*", "moved_from")
    )
    current = apply_changes(products, changes_with_old_key, "product_id")
    reordered = current.select(*current.drop("moved_from").columns, "moved_from")
    return publish(reordered, f"{out_dir}/products")
