"""Physical layouts for data skipping: partitioned tables and sorted copies."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.logic import all_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.slicing import Order, to_sort_columns
from tallyhouse.plans.sizing import broadcast_if_small, parallelism
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish, publish_partitioned

_MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class Partitioning(ABC):
    """Base class for rules that assign rows to partitions by the value of ``column``."""

    column: str

    @abstractmethod
    def label(self, value: Column) -> Column:
        """Return the partition label for ``value``."""

    def may_hold(self, label: Column, lower: Any, upper: Any) -> Column:
        """Return whether partition ``label`` may contain values in ``[lower, upper]``."""
        return lit(True)


@dataclass(frozen=True)
class RangePartitioning(Partitioning):
    """Named partitions with ascending, exclusive upper bounds; other values go to ``catch_all``."""

    upper_bounds: Mapping[str, Any]
    catch_all: str

    def label(self, value: Column) -> Column:
        cases = (when(value < bound, name) for name, bound in self.upper_bounds.items())
        return coalesce(*cases, lit(self.catch_all))

    def may_hold(self, label: Column, lower: Any, upper: Any) -> Column:
        names = [*self.upper_bounds, self.catch_all]
        start, stop = (
            sum(end >= b for b in self.upper_bounds.values()) for end in (lower, upper)
        )
        return label.isin(names[start : stop + 1])


@dataclass(frozen=True)
class ListPartitioning(Partitioning):
    """One partition per listed value; other values go to ``catch_all``."""

    values: Sequence[str]
    catch_all: str

    def label(self, value: Column) -> Column:
        return when(value.isin(*self.values), value).otherwise(self.catch_all)


@dataclass(frozen=True)
class HashPartitioning(Partitioning):
    """Hash partitions numbered from 0 to ``count - 1``."""

    count: int

    def label(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.count)).cast("int")


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one directory level per entry in ``levels``, keyed by partition column name.

    Spark prunes partitions only on partition columns, so the read methods translate a predicate
    on the source column into one on the partition column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    levels: Mapping[str, Partitioning]

    def write(self, df: DataFrame, order: Order, drop_copies: bool = False) -> None:
        publish_partitioned(
            self._labelled(df), self.path, list(self.levels), order, drop_copies
        )

    def read(self) -> DataFrame:
        """Read the table with its partition columns, excluding dropped partitions."""
        schema = self._labelled(self.spark.createDataFrame([], self.schema)).schema
        df = self.spark.read.schema(schema).parquet(self.path)
        dropped = (name.split("=", 1) for name in self._drop_marks().names())
        return df.filter(
            all_of(col(level) != unquote(label) for level, label in dropped)
        )

    def read_between(self, column: str, lower: Any, upper: Any) -> DataFrame:
        """Read rows where ``column`` is between ``lower`` and ``upper``, inclusive."""
        predicates = (
            rule.may_hold(label, lower, upper)
            for label, rule in self._levels_on(column)
        )
        return self.read().filter(
            all_of(predicates) & col(column).between(lower, upper)
        )

    def read_equal(self, column: str, value: Any) -> DataFrame:
        """Read rows where ``column`` equals ``value``, using null-safe equality."""
        literal = lit(value).cast(self.schema[column].dataType)
        predicates = (
            label == rule.label(literal) for label, rule in self._levels_on(column)
        )
        return self.read().filter(all_of(predicates) & col(column).eqNullSafe(literal))

    def drop_partition(self, level: str, label: str | int) -> None:
        """Soft-delete a partition. Its directory remains until the owner reclaims the space."""
        if level not in self.levels:
            raise KeyError(f"{self.path} is not partitioned by {level}")
        marker = f"{level}={quote(str(label), safe='')}"
        if marker not in self._drop_marks().names():
            self._drop_marks().write_text(marker, "")

    def _labelled(self, df: DataFrame) -> DataFrame:
        labels = {
            name: rule.label(col(rule.column)) for name, rule in self.levels.items()
        }
        return df.withColumns(labels)

    def _levels_on(self, column: str) -> list[tuple[Column, Partitioning]]:
        return [
            (col(name), rule)
            for name, rule in self.levels.items()
            if rule.column == column
        ]

    def _drop_marks(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_dropped")


def publish_sorted(df: DataFrame, path: str, order: Order) -> DataFrame:
    """Publish a sorted copy whose files cover consecutive ranges of ``order``.

    Parquet min/max statistics then enable file skipping for filters on the leading columns.
    Filter ``df`` first to emulate a partial index; select or derive columns for a covering index.
    """
    return publish(df.orderBy(to_sort_columns(order)), path)


def with_file_counts(partitions: DataFrame, rows_per_file: Column) -> DataFrame:
    """Add each partition's target ``file_count``, based on ``row_count`` and ``rows_per_file``.

    Skewed partitions get extra files so that their writes are spread across tasks.
    """
    rows_per_task = partitions.agg(
        F.sum("row_count") / parallelism(partitions.sparkSession)
    ).scalar()
    max_rows = least(rows_per_file, greatest(rows_per_task, lit(_MIN_FILE_ROWS)))
    return partitions.withColumn("file_count", ceil(col("row_count") / max_rows))


def publish_compacted(
    df: DataFrame, path: str, partition_by: Sequence[str], file_counts: DataFrame
) -> DataFrame:
    """Publish the partitions listed in ``file_counts``, each in at most ``file_count`` files.

    Uses zstd for a higher compression ratio than the default codec.
    """
    counts = broadcast_if_small(file_counts.select(*partition_by, "file_count"))
    file_index = pmod(xxhash64(*df.columns), col("file_count"))
    num_tasks = parallelism(df.sparkSession)
    task_id = pmod(F.hash(*partition_by) + file_index, lit(num_tasks)).cast("int")
    repartitioned = lookup_join(df, counts, partition_by, "inner").repartitionById(
        num_tasks, task_id
    )
    return publish(
        repartitioned.drop("file_count"), path, partition_by, compression="zstd"
    )
