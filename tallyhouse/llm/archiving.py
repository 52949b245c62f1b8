"""Archive web pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    when,
)

from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.parquet import set_aside

PAGE_ID_HEADER = "page-id"

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one record for ``write_warc`` per row of ``pages(page_id, url, html)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a
    response record, and the others get revisit records that reference it and have no payload.
    Null html is treated as empty, a null url or id omits its header, and null ids sort last.
    Duplicate rows produce duplicate records, empty input produces none, and extra columns are
    ignored.
    """
    page_id = col("page_id")
    payload = col("payload")
    digest = col("digest")
    hashed_pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    ).withColumn("digest", sha2(payload, 256))
    # Keep only duplicated digests. As long as there are few, the join avoids shuffling the pages.
    originals = set_aside(
        hashed_pages.filter(length(payload) >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_id).alias("original_id"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    original_id = col("original_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    return salted_join(
        hashed_pages, originals, ["digest"], "left", spread_by="page_id"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id, digest).alias("record_id"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id(original_id, digest)).alias("refers_to"),
        concat(lit("sha256:"), digest).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(
            lit([PAGE_ID_HEADER, "WARC-Profile"]),
            array(page_id.cast("string"), when(is_revisit, _REVISIT_PROFILE)),
        ).alias("headers"),
        format_string(f"{_HTTP_HEADERS}\r\n\r\n", length(payload))
        .cast("binary")
        .alias("http_headers"),
        when(~is_revisit, payload).alias("payload"),
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, or null if it is missing.

    ``records`` must have ``record_type``, ``record_id`` and ``refers_to``, and is scanned
    multiple times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), *columns
    ).distinct()
    revisits = records.filter(is_revisit).drop(*columns)
    resolved = salted_join(
        revisits, originals, ["refers_to"], "left", spread_by="record_id"
    )
    return non_revisits.unionByName(resolved)


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    id_hash = md5(concat_ws(":", page_id, digest))
    return regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
