"""Keyset pagination. Keys must be unique and non-null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, lit, struct

from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.windows import lag, row_number, with_windows
from tallyhouse.plans.lineage import materialize


def get_page_after(
    df: DataFrame, keys: Sequence[str], after: Sequence[object] | None, page_size: int
) -> DataFrame:
    """Return the page following the key values in ``after``, or the first page if it is None."""
    if after is not None:
        is_after_cursor = lit(False)
        for key, value in reversed(list(zip(keys, after, strict=True))):
            is_after_cursor = (col(key) > value) | (
                (col(key) == value) & is_after_cursor
            )
        df = df.filter(is_after_cursor)
    return df.orderBy(*keys).limit(page_size)


def paginate(
    df: DataFrame, keys: Sequence[str], page_size: int, cursor: str | None = None
) -> DataFrame:
    """Add each row's ``page_no`` and its ``position`` within the page, both 1-based.

    If ``cursor`` is given, a struct column of that name holds the keys to pass to
    ``get_page_after`` to fetch the row's page; it is null on the first page.
    """
    window_functions = {"_number": row_number()} | (
        {cursor: lag(struct(*keys))} if cursor else {}
    )
    row_index = col("_number") - 1
    pages = (
        with_windows(materialize(df), [], keys, **window_functions)
        .withColumn("page_no", floor_div(row_index, page_size) + 1)
        .withColumn("position", (row_index % page_size + 1).cast("int"))
        .drop("_number")
    )
    if cursor is None:
        return pages
    page_window = Window.partitionBy("page_no").orderBy("position")
    return pages.withColumn(cursor, first(cursor).over(page_window))
