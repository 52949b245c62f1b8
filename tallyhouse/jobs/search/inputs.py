"""Load the catalogue and saved searches with the schemas that the search operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.tables import load_for_parsing, load_table

#: Text columns included in the catalogue's stored index.
PRODUCT_FIELDS = ("product_name", "description")


def load_product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products as documents for text analysis."""
    return load_for_parsing(spark, data_dir, "products").withColumnRenamed(
        "product_id", "doc_id"
    )


def load_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products as documents for filters and joins only."""
    return load_table(spark, data_dir, "products").withColumnRenamed(
        "product_id", "doc_id"
    )


def saved_searches(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return load_table(spark, data_dir, "saved_searches").filter(col("kind") == kind)


def to_product_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Select ``search_id``, ``doc_id`` aliased back to ``product_id``, and the given columns."""
    return hits.select("search_id", col("doc_id").alias("product_id"), *columns)
