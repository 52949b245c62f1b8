"""Infer a mapping from schemaless JSON documents."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.documents import trees
from tallyhouse.operators.python_rows import map_rows

_DOCUMENTS_PER_BATCH = 10_000
_DATE_PREFIX_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_FIELD_TYPES = {
    bool: "boolean",
    int: "long",
    trees.BigInteger: "long",
    Decimal: "float",
    str: "text",
}


def infer_fields(documents: DataFrame, column: str) -> DataFrame:
    """Infer field types and count the documents containing each (``path``, ``field_type``).

    Nested fields use dot-separated paths at any depth, without array indices.
    ``has_conflict`` flags paths with multiple types. Rows that are not JSON objects are skipped.
    """

    def count_fields(rows: Iterator[tuple[str]]) -> Iterator[tuple[str, str, int]]:
        while batch := list(itertools.islice(rows, _DOCUMENTS_PER_BATCH)):
            counts = Counter(
                field for (text,) in batch for field in _extract_fields(text)
            )
            for (path, field_type), count in counts.items():
                yield path.encode(errors="replace").decode(), field_type, count

    partial_counts = map_rows(
        documents.select(column),
        count_fields,
        "path string, field_type string, doc_count bigint",
    )
    return (
        partial_counts.groupBy("path", "field_type")
        .agg(F.sum("doc_count").alias("doc_count"))
        .withColumn("has_conflict", F.count("*").over(Window.partitionBy("path")) > 1)
    )


def _extract_fields(text: str | None) -> set[tuple[str, str]]:
    document = trees.parse(text)
    if not isinstance(document, dict):
        return set()
    return {
        (
            ".".join([name for name in path if name is not None]),
            _infer_field_type(value),
        )
        for path, value in trees.iter_scalars(document)
        if value is not None
    }


def _infer_field_type(value: Any) -> str:
    if isinstance(value, str) and _DATE_PREFIX_PATTERN.match(value):
        return "date"
    return _FIELD_TYPES[type(value)]
