"""Exactly-once ingestion per id, regardless of late or duplicate delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import floor_time, micros_between
from tallyhouse.sources.batches import MergeOnReadTable, RangeIndexedTable

_MICROSECOND = timedelta(microseconds=1)


class DeduplicatedTable:
    """An append-only table with one row per id. Rows sharing an id must be exact duplicates.

    Deduplicating against the table itself avoids both an unbounded state store and a watermark
    that could miss late duplicates. Each batch reads only the id column, and only from earlier
    batches with overlapping id ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        id_column: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """``schema`` is the input schema; ``prepare`` transforms new rows before they are stored."""
        stored_schema = prepare(spark.createDataFrame([], schema)).schema
        self._table = RangeIndexedTable(spark, path, stored_schema, id_column)
        self._id, self._prepare = id_column, prepare

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.add(df, batch_id)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows with previously unseen ids."""
        id_ranges = self._table.spans_of(df)
        existing_rows = self._table.read_near(id_ranges, before=batch_id)
        new_rows = df.distinct().join(existing_rows, self._id, "left_anti")
        return self._table.append(batch_id, self._prepare(new_rows), id_ranges)

    def read(self) -> DataFrame:
        return self._table.read()


class IngestHistogram:
    """Incremental counts and sums, grouped by ``keys`` and a tumbling window on ``ts``.

    A row is late if its ``received_at`` is more than ``grace`` after the end of its window.
    Deriving lateness from these two columns instead of a watermark makes replays deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        id_column: str,
        keys: Sequence[str],
        measure: str,
        width: timedelta,
        grace: timedelta,
    ) -> None:
        self._keys = keys
        self._measure = measure
        self._width = width
        self._grace = grace
        self._arrivals = DeduplicatedTable(spark, f"{path}/arrivals", schema, id_column)
        bucket_schema = self._add_up(self._tally(self._arrivals.read())).schema
        self._buckets = MergeOnReadTable(
            spark, f"{path}/buckets", bucket_schema, self._add_up
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        self._buckets.append(batch_id, self._tally(self._arrivals.add(df, batch_id)))

    def read(self) -> DataFrame:
        """Return ``row_count`` and ``total`` of on-time rows per ``window_start`` and keys."""
        return self._buckets.read().filter(col("row_count") > 0).drop("late_count")

    def late_count(self) -> int:
        return self._buckets.read_unmerged().agg(F.sum("late_count")).first()[0] or 0

    def _tally(self, df: DataFrame) -> DataFrame:
        window_start = floor_time("ts", self._width // _MICROSECOND)
        late_threshold_us = (self._width + self._grace) // _MICROSECOND
        is_late = micros_between(window_start, "received_at") > late_threshold_us
        return df.select(
            window_start.alias("window_start"),
            *self._keys,
            (~is_late).cast("int").alias("row_count"),
            coalesce(when(~is_late, col(self._measure)), lit(0)).alias("total"),
            is_late.cast("int").alias("late_count"),
        )

    def _add_up(self, partial_aggregates: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("row_count", "total", "late_count")
        )
        return partial_aggregates.groupBy("window_start", *self._keys).agg(*sums)
