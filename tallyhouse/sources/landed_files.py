"""Read whole files as rows with the columns of the ``raw_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64


def read_folder(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read each file under ``path`` as a row: ``file_id``, ``received_at``, ``dataset``, ``body``.

    The ID is a hash of the file's ``path``, so it is stable across reads.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        xxhash64("path").alias("file_id"),
        col("modificationTime").alias("received_at"),
        lit(dataset).alias("dataset"),
        col("content").cast("string").alias("body"),
        "path",
    )
