"""Ingest, validate and transform product documents from landed bulk files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from tallyhouse.documents import mapping
from tallyhouse.documents.evolution import EvolvingCollection
from tallyhouse.documents.inference import infer_fields
from tallyhouse.documents.mapping import Timestamp, Integer, ListOf, Money, Record, Text
from tallyhouse.documents.store import DocumentStore
from tallyhouse.jobs.common import incremental_job, job, resolve_output_dir
from tallyhouse.sources.bulk_files import extract_document_lines, parse_documents
from tallyhouse.sources.landed_files import read_folder
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_for_parsing

PRODUCT_MAPPING = Record(
    {
        "product_id": Text(),
        "name": Text(),
        "description": Text(),
        "category": Text(),
        "price": Money(),
        "stock_count": Integer(),
        "created_at": Timestamp(),
        "reviews": ListOf(
            Record({"user": Text(), "rating": Integer(), "comment": Text()})
        ),
    }
)
PRODUCT_MAPPING_V1 = Record({"product_id": Text(), "name": Text()})
PRODUCT_MAPPING_V2 = Record(
    {**PRODUCT_MAPPING_V1.fields, "stock_count": Integer("bigint")}
)


@incremental_job
def bulk_ingest_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    folder_dataset: str = "catalog",
    out_dir: str | None = None,
) -> DataFrame:
    """Load bulk requests into a document store, and return the current version of each document.

    If ``folder`` is set, its files are loaded instead of the ``raw_files`` table, and requests
    without a dataset default to ``folder_dataset``. Subsequent runs with the same ``out_dir``
    load only new files.
    """
    out_dir = resolve_output_dir(spark, out_dir, "document-store")
    store = DocumentStore(spark, f"{out_dir}/requests")
    files = (
        read_folder(spark, folder, folder_dataset)
        if folder
        else _load_bulk_files(spark, data_dir)
    )
    version = store.load(files)
    return store.publish_current(f"{out_dir}/current_v{version}")


@job
def compact_document_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load and compact a document store, and report document, byte and file counts per dataset."""
    out_dir = resolve_output_dir(spark, out_dir, "compacted-store")
    store = DocumentStore(spark, f"{out_dir}/requests")
    version = store.load(_load_bulk_files(spark, data_dir))
    return store.compact(f"{out_dir}/compacted_v{version}")


@job
def strict_ingest_documents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate each document against the product mapping and return its outcome.

    Accepted documents are written as typed columns to the ``outcome=accepted`` partition.
    Rejected documents keep their raw text and are partitioned by rejection reason.
    """
    validated = mapping.apply_mapping(
        parse_documents(_load_bulk_files(spark, data_dir)), PRODUCT_MAPPING
    )
    is_accepted = col("outcome") == mapping.ACCEPTED
    published = publish(
        validated.withColumn("document", when(~is_accepted, col("document"))),
        f"{resolve_output_dir(spark, out_dir, 'strict-documents')}/products",
        ["outcome"],
    )
    review_count = when(is_accepted, coalesce(array_size("reviews"), lit(0)))
    return published.select(
        "file_id",
        "line_no",
        "outcome",
        "product_id",
        "price",
        review_count.alias("review_count"),
    )


@job
def infer_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the documents' field paths and types, with counts and type conflicts."""
    return infer_fields(
        extract_document_lines(_load_bulk_files(spark, data_dir)), "document"
    )


@job
def evolve_document_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    changed_at: datetime = datetime(2025, 12, 1, tzinfo=UTC),
    out_dir: str | None = None,
) -> DataFrame:
    """Write documents under two schema versions and read them back with a merged schema.

    Version 2 adds ``stock_count`` and applies to files received at or after ``changed_at``.
    """
    files = _load_bulk_files(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir, 'evolving-documents')}/products"
    collection = EvolvingCollection(spark, path)
    is_before_change = col("received_at") < changed_at
    schema_versions = [
        (PRODUCT_MAPPING_V1, is_before_change),
        (PRODUCT_MAPPING_V2, ~is_before_change),
    ]
    for version, (product_mapping, time_filter) in enumerate(schema_versions, start=1):
        documents = parse_documents(files.filter(time_filter)).filter(
            col("content").isNotNull()
        )
        typed_documents = documents.withColumn(
            "content", product_mapping.read(col("content"))
        )
        collection.append(
            version, typed_documents.select("file_id", "line_no", "content.*")
        )
    merged = collection.read()
    return merged.select(
        "file_id", "line_no", "schema_version", *PRODUCT_MAPPING_V2.fields
    )


@job
def normalize_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's ``created_at`` as a timestamp and report its source format."""
    documents = parse_documents(_load_bulk_files(spark, data_dir)).filter(
        col("content").isNotNull()
    )
    normalized = mapping.normalize_dates(documents, "created_at")
    return normalized.select("file_id", "line_no", "date_format", "created_at")


def _load_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = load_for_parsing(spark, data_dir, "raw_files")
    return files.filter(col("kind") == "bulk").drop("kind")
