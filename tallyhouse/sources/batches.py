"""Append-only tables made of numbered, immutable batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaChangeError
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish

#: The [min, max] range of a column per hash bucket of its grouping columns.
Spans = dict[str, list[int]]
_SPAN_SLOTS = 1_024


class BatchTable:
    """A Parquet table with one directory per batch, compatible with standard Spark readers.

    Writes are atomic and idempotent per batch ID. A step that is retried after a failure can read
    with ``before`` to get the same snapshot as its first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def batch_ids(self, before: int | None = None) -> list[int]:
        names = Folder(self.spark, self.path).names()
        ids = sorted(int(name.removeprefix("batch=")) for name in names)
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` unless it exists, and return the stored batch."""
        batch = df.select(self.schema.fieldNames())
        actual = batch.schema.simpleString()
        expected = self.schema.simpleString()
        if actual != expected:
            raise SchemaChangeError(f"{self.path} holds {expected}, not {actual}")
        return publish(batch, self._batch_path(batch_id), self.partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batch_ids(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._batch_path, batch_ids)).select(
            self.schema.fieldNames()
        )

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class RangeIndexedTable:
    """A batch table with min/max statistics on an integer ``column`` for data skipping.

    Each batch has a metadata file with its value ranges and cumulative high-water marks. A lookup
    scans back from the latest batch until the marks fall below the requested ranges. If values
    mostly increase in each ``within`` group, it lists and reads only a few recent batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        column: str,
        within: Sequence[str] = (),
    ) -> None:
        self._batches = BatchTable(spark, path, schema)
        self._notes = Folder(spark, f"{path}/_spans")
        self._column, self._within = column, within

    def spans_of(self, df: DataFrame) -> Spans:
        bucket = pmod(F.hash(lit(0), *self._within), lit(_SPAN_SLOTS))
        spans = (
            df.groupBy(bucket).agg(F.min(self._column), F.max(self._column)).collect()
        )
        return {
            str(bucket): [low, high] for bucket, low, high in spans if low is not None
        }

    def append(
        self, batch_id: int, df: DataFrame, spans: Spans | None = None
    ) -> DataFrame:
        """Write a batch and return it. Batch IDs must increase; ``spans`` must cover all rows."""
        stored = self._batches.append(batch_id, df)
        if not self._notes.holds(str(batch_id)):
            spans = self.spans_of(stored) if spans is None else spans
            previous_id = self._newest(before=batch_id)
            high_water_marks = (
                {} if previous_id is None else self._note(previous_id)["highest"]
            )
            for bucket, (_, high) in spans.items():
                high_water_marks[bucket] = max(high, high_water_marks.get(bucket, high))
            metadata = {
                "previous": previous_id,
                "spans": spans,
                "highest": high_water_marks,
            }
            self._notes.write_text(str(batch_id), json.dumps(metadata))
        return stored

    def read(self) -> DataFrame:
        return self._batches.read()

    def read_near(self, spans: Spans, before: int) -> DataFrame:
        """Read a superset of the rows within ``spans`` from batches with an ID below ``before``."""
        matching_ids, batch_id = [], self._newest(before)
        while batch_id is not None:
            metadata = self._note(batch_id)
            if not any(
                spans[b][0] <= high
                for b, high in metadata["highest"].items()
                if b in spans
            ):
                break
            span_pairs = [
                (span, spans[bucket])
                for bucket, span in metadata["spans"].items()
                if bucket in spans
            ]
            if any(
                stored[0] <= query[1] and query[0] <= stored[1]
                for stored, query in span_pairs
            ):
                matching_ids.append(batch_id)
            batch_id = metadata["previous"]
        bounds = [bound for span in spans.values() for bound in span] or [0]
        is_in_range = col(self._column).between(min(bounds), max(bounds))
        return self._batches.read_batches(matching_ids).filter(is_in_range)

    def _newest(self, before: int) -> int | None:
        if self._notes.holds(str(before - 1)):
            return before - 1
        return max(
            (n for n in map(int, self._notes.names()) if n < before), default=None
        )

    def _note(self, batch_id: int) -> dict:
        return json.loads(self._notes.read_text(str(batch_id)))


class MergeOnReadTable:
    """Keyed state stored as per-batch changes that are merged on read.

    A batch's write cost depends only on its own changes. Every ``fold_every`` batches, changes are
    compacted into a new base snapshot, so a read never merges more than that many. ``merge`` must
    preserve the schema and be associative: merging in stages must equal merging all at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 16,
        prune: Callable[[DataFrame, int], DataFrame] = lambda df, batch_id: df,
    ) -> None:
        """Open the table. During compaction, ``prune`` may drop rows no reader will need again."""
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._bases = BatchTable(spark, f"{path}/bases", schema)
        self._merge, self._prune = merge, prune
        self._fold_every = fold_every

    def append(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write the merged ``changes`` of one batch and return them. Batch IDs must increase."""
        stored = self._changes.append(batch_id, self._merge(changes))
        if (batch_id + 1) % self._fold_every == 0:
            self._bases.append(
                batch_id, self._prune(self.read(before=batch_id + 1), batch_id)
            )
        return stored

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged state of all batches, or of those with an ID below ``before``."""
        return self._merge(self.read_unmerged(before))

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read the latest base and later changes, so callers can filter by key before merging."""
        base_ids = self._bases.batch_ids(before)[-1:]
        change_ids = [
            i
            for i in self._changes.batch_ids(before)
            if not base_ids or i > base_ids[0]
        ]
        changes = self._changes.read_batches(change_ids)
        return (
            changes.unionByName(self._bases.read_batches(base_ids))
            if base_ids
            else changes
        )
