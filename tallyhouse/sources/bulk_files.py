"""Parse bulk request files, whose lines alternate between an action and a JSON document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions import json_values as js
from tallyhouse.plans.lineage import with_columns_evaluated_once


def explode_line_pairs(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into ``action``, ``document`` and the document's ``line_no``.

    The trailing newline is optional. An unpaired action at the end of a file gets a null document
    and its own line number.
    """
    other_columns = [name for name in files.columns if name != "body"]
    lines = col("lines")
    # Do not count the empty string after a trailing newline as a line.
    line_count = size(lines) - (element_at(lines, -1) == "").cast("int")

    def build_pair(index: Column) -> Column:
        return struct(
            least(index + 2, line_count).alias("line_no"),
            get(lines, index).alias("action"),
            when(index + 1 < line_count, get(lines, index + 1)).alias("document"),
        )

    action_indexes = when(line_count > 0, sequence(lit(0), line_count - 1, lit(2)))
    with_lines = files.withColumn("lines", split("body", "\n"))
    return with_lines.select(
        *other_columns, inline(transform(action_indexes, build_pair))
    )


def extract_document_lines(files: DataFrame) -> DataFrame:
    """Return the document lines, ignoring their actions."""
    return explode_line_pairs(files).filter(col("document").isNotNull()).drop("action")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each document line into the variant ``content``, null unless it is a JSON object."""
    js.allow_duplicate_json_keys(files.sparkSession)
    return with_columns_evaluated_once(
        extract_document_lines(files), content=js.parse_object("document")
    )


def parse_index_requests(files: DataFrame) -> DataFrame:
    """Parse and validate each action/document pair as an index request.

    ``dataset`` comes from the action, falling back to the file's dataset. ``given_id`` is the
    action's ID, if any. ``content`` is the parsed document. ``problem`` is the validation error
    code, or null for a valid pair.
    """
    js.allow_duplicate_json_keys(files.sparkSession)
    target = js.member(js.parse_json("action"), "index")
    pairs = with_columns_evaluated_once(
        explode_line_pairs(files), target=target, content=js.parse_object("document")
    )
    error_code = (
        when(col("document").isNull(), "unpaired_action")
        .when(~js.is_object(col("target")), "bad_action")
        .when(col("content").isNull(), "bad_document")
    )
    return pairs.withColumns(
        {
            "dataset": coalesce(js.as_string(js.member("target", "_index")), "dataset"),
            "given_id": js.as_string(js.member("target", "_id")),
            "problem": error_code,
        }
    ).drop("target")
