"""Start streams, and replay stored tables as streams for backfills."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish

BatchHandler = Callable[[DataFrame, int], None]

_MIN_BYTES_PER_TASK = 512 * 1024


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from ``checkpoint_path``.

    With a trigger ``interval`` such as ``"1 second"``, the query runs until it is stopped.
    Otherwise it uses the ``availableNow`` trigger and terminates once it has caught up.
    """
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start()


def run_available_now(
    stream: DataFrame, handler: BatchHandler, checkpoint_path: str
) -> None:
    """Process all data that has arrived since the last run, blocking until done."""
    start(stream, handler, checkpoint_path).awaitTermination()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    num_batches: int,
    landing_path: str,
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches.

    The file source consumes whole files, so a table with a single file or too few files is first
    rewritten to ``landing_path`` as smaller files. Other tables are read in place.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        batch_bytes = Folder(spark, path).size_in_bytes() // num_batches
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            1 + batch_bytes // _MIN_BYTES_PER_TASK,
        )
        path = landing_path
        df = publish(
            df, path, maxRecordsPerFile=math.ceil(df.count() / num_batches / num_tasks)
        )
    return read_parquet_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )
