"""An append-only document store with last-write-wins upserts by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    least,
    left,
    lit,
    octet_length,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import ceil_div
from tallyhouse.operators.comparison import verify_same_rows
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.bulk_files import parse_index_requests
from tallyhouse.sources.layout import publish_compacted
from tallyhouse.sources.parquet import publish

#: Sort columns that define the order of writes.
WRITE_ORDER = ("received_at", "file_id", "line_no")

_QUARANTINE_FOLDER = "quarantine"
_COMPACTED_FILE_BYTES = 128 * 1024 * 1024
_REQUEST_SCHEMA = """
    file_id bigint, received_at timestamp, line_no int, dataset string, given_id string,
    action string, document string, problem string, folder string"""


def live_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per (``dataset``, ``given_id``), plus all writes without an id."""
    fallback_key = when(col("given_id").isNull(), struct("file_id", "line_no"))
    return first_per_group(
        writes.withColumn("_identity", fallback_key),
        ["dataset", "given_id", "_identity"],
        [desc(name) for name in WRITE_ORDER],
    ).drop("_identity")


class DocumentStore:
    """Stores all loaded requests, partitioned by dataset, with invalid requests quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._requests = BatchTable(
            spark, path, _REQUEST_SCHEMA, partition_by=["folder"]
        )

    def load(self, files: DataFrame) -> int:
        """Ingest requests from bulk files, skipping any ``file_id`` that is already loaded.

        Returns the store version, which increments with every load that adds data.
        """
        version = self._requests.next_batch_id()
        loaded_files = self._requests.read().select("file_id").distinct()
        requests = parse_index_requests(
            files.join(loaded_files, "file_id", "left_anti")
        )
        if version > 0 and requests.isEmpty():
            return version
        folder = when(col("problem").isNull(), _dataset_folder()).otherwise(
            _QUARANTINE_FOLDER
        )
        self._requests.append(version, requests.withColumn("folder", folder))
        return version + 1

    def writes(self) -> DataFrame:
        """Return all valid requests, including superseded ones."""
        return (
            self._requests.read()
            .filter(col("folder") != _QUARANTINE_FOLDER)
            .drop("action", "problem")
        )

    def quarantine(self) -> DataFrame:
        """Return invalid action/document pairs with their file, line number and ``problem``."""
        invalid = self._requests.read().filter(col("folder") == _QUARANTINE_FOLDER)
        return invalid.select("file_id", "line_no", "problem", "action", "document")

    def current(self) -> DataFrame:
        """Return the latest write per (``dataset``, ``doc_id``), with the write count as ``version``.

        Documents without an explicit id get one derived from their file id and line number.
        """
        doc_id = coalesce("given_id", concat_ws(":", "file_id", "line_no"))
        latest_write = F.max(struct(*WRITE_ORDER, "document"))
        return (
            self.writes()
            .groupBy("dataset", doc_id.alias("doc_id"))
            .agg(
                count("*").alias("version"),
                latest_write["file_id"].alias("file_id"),
                latest_write["document"].alias("document"),
            )
        )

    def publish_current(self, path: str) -> DataFrame:
        """Write the ``current`` documents to ``path``, partitioned by dataset."""
        documents = self.current().withColumn("folder", _dataset_folder())
        return publish(documents, path, ["folder"]).drop("folder")

    def compact(self, path: str) -> DataFrame:
        """Compact live documents into ``path``, verify the output and return per-dataset stats."""
        usage_before = materialize(_compute_storage_usage(self.writes()))
        file_count = least("files", ceil_div(col("bytes"), _COMPACTED_FILE_BYTES))
        file_counts = usage_before.withColumns(
            {"folder": _dataset_folder(), "file_count": file_count}
        )
        live_docs = live_writes(self.writes())
        compacted = publish_compacted(live_docs, path, ["folder"], file_counts)
        verify_same_rows(live_docs, compacted, f"compaction to {path}")

        usage_after = _compute_storage_usage(compacted)
        return usage_before.join(usage_after, "dataset").select(
            "dataset",
            usage_before.docs.alias("stored_docs"),
            (usage_before.docs - usage_after.docs).alias("dead_docs"),
            usage_after.docs.alias("live_docs"),
            usage_after.bytes.alias("live_bytes"),
            usage_before.files.alias("files_before"),
            usage_after.files.alias("files_after"),
        )


def _dataset_folder() -> Column:
    """Build a short, path-safe partition name, since dataset names are arbitrary request input."""
    sanitized_prefix = regexp_replace(left("dataset", lit(40)), r"[^\w-]", "_")
    return concat_ws("-", sanitized_prefix, F.hex(xxhash64("dataset")))


def _compute_storage_usage(documents: DataFrame) -> DataFrame:
    return documents.groupBy("dataset").agg(
        count("*").alias("docs"),
        F.sum(octet_length("document")).alias("bytes"),
        count_distinct("_metadata.file_path").alias("files"),
    )
