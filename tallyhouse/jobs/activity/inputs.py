"""Load and deduplicate activity log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tallyhouse.sources.tables import load_table


def load_activities(
    spark: SparkSession, data_dir: str, activity_type: str
) -> DataFrame:
    """Load activities of one type. Redelivered rows are not deduplicated."""
    log = load_table(spark, data_dir, "activity_log")
    return log.filter(col("activity_type") == activity_type)


def deduplicate_activities(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``log_id`` and ``columns`` once per activity. Rows sharing an id are duplicates."""
    return df.select("log_id", *columns).distinct()


def month_start() -> Column:
    return trunc("activity_date", "month").alias("month_start")
