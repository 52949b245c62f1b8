"""Write-once Parquet tables.

Each table is written to a hidden staging path and renamed on completion, so an existing path
always holds a complete table. Nothing is overwritten: each new version goes to a new path.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.slicing import Order, to_sort_columns
from tallyhouse.plans.lineage import fresh_folder
from tallyhouse.plans.sizing import parallelism
from tallyhouse.sources.files import Folder

logger = logging.getLogger(__name__)

_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Write ``df`` to ``path`` unless the path already exists, and return the stored table.

    Skipping completed tables makes the write idempotent, so a rerun does not load duplicates.
    """
    spark = df.sparkSession
    target = Folder(spark, path)
    if target.exists():
        logger.info("keeping the finished table %s", path)
    else:
        staging_path = target.staging_path()
        with _timestamps_with_statistics(spark):
            df.write.options(**options).partitionBy(*partition_by).parquet(staging_path)
        target.take_over(staging_path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def set_aside(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory and read it back.

    Prefer this to a checkpoint for iterative self-joins. A checkpoint preserves the optimizer's
    size estimate, which is squared on each iteration until it is large enough to stall planning.
    """
    return publish(df, fresh_folder(df.sparkSession, "intermediate"))


def publish_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order: Order,
    deduplicate: bool = False,
) -> DataFrame:
    """Publish one directory per partition, with files covering consecutive ranges of ``order``.

    Small partitions produce one or two files; large ones are written by many tasks. Range
    partitioning co-locates duplicate rows, so ``deduplicate`` needs no extra shuffle.
    """
    repartitioned = df.repartitionByRange(
        parallelism(df.sparkSession), *to_sort_columns([*partition_by, *order])
    )
    if deduplicate:
        repartitioned = repartitioned.distinct()
    sorted_df = repartitioned.sortWithinPartitions(
        *partition_by, *to_sort_columns(order)
    )
    return publish(sorted_df, path, partition_by)


@contextlib.contextmanager
def _timestamps_with_statistics(spark: SparkSession) -> Iterator[None]:
    """Temporarily use TIMESTAMP_MICROS; legacy INT96 lacks min/max statistics for file skipping."""
    previous = spark.conf.get(_TIMESTAMP_SETTING)
    spark.conf.set(_TIMESTAMP_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(_TIMESTAMP_SETTING, previous)
