"""Generate integer series and deterministic pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from tallyhouse.plans.sizing import parallelism

_CHUNK_SIZE = 4_096
_ROWS_PER_TASK = 5_000_000


def generate_series(
    spark: SparkSession, output_col: str, start: int, end: int
) -> DataFrame:
    """Generate the integers from ``start`` to ``end`` inclusive, scaling partitions with size."""
    num_partitions = max(parallelism(spark), (end - start) // _ROWS_PER_TASK)
    return spark.range(start, end + 1, numPartitions=num_partitions).toDF(output_col)


def explode_series(
    df: DataFrame, output_col: str, start: Column, end: Column, spread: bool = False
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive.

    The series is generated in chunks to avoid building one large array. With ``spread``, the
    chunks are repartitioned across all tasks before they are exploded.
    """
    chunk_start = col("_chunk")
    chunks_df = df.filter(start <= end).withColumn(
        "_chunk", explode(sequence(start, end, lit(_CHUNK_SIZE)))
    )
    if spread:
        chunks_df = chunks_df.repartition(
            parallelism(df.sparkSession), *chunks_df.columns
        )
    numbers = explode(sequence(chunk_start, least(end, chunk_start + _CHUNK_SIZE - 1)))
    return chunks_df.withColumn(output_col, numbers).drop("_chunk")


def pseudo_random(key: Column, min_value: int, max_value: int, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a uniformly distributed integer, independent of partitioning."""
    return min_value + pmod(xxhash64(key, lit(seed)), lit(max_value - min_value + 1))
