"""Summarize page cache usage across a fleet from dumps with one row per cached page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.logic import all_of
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.lineage import materialize

LABEL_COLUMNS = ("page_type", "table_name", "index_name")
#: The grouping columns for each breakdown.
BREAKDOWNS = {
    "type": LABEL_COLUMNS[:1],
    "table": LABEL_COLUMNS[1:2],
    "index": LABEL_COLUMNS[1:],
}


def summarize_page_cache(pages: DataFrame, page_kb: int) -> DataFrame:
    """Return page count, dirty pages, size and pool percentage per host and ``BREAKDOWNS`` group.

    A null page type forms its own group; pages with a null table or index are excluded from the
    breakdowns on that column. Pages are pre-aggregated once per label combination, and every
    breakdown is rolled up from those counts.
    """
    base_counts = materialize(
        pages.groupBy("host", *LABEL_COLUMNS).agg(
            count("*").alias("page_count"), count_if("is_dirty").alias("dirty_pages")
        )
    )
    count_columns = ("page_count", "dirty_pages")
    group_keys = array_compact(array(*map(_group_key, BREAKDOWNS)))
    group_counts = (
        base_counts.select("host", *count_columns, inline(group_keys))
        .groupBy("host", "breakdown", *LABEL_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    pool_totals = base_counts.groupBy("host").agg(F.sum("page_count").alias("pool"))
    size_mb = rounded_ratio(col("page_count") * page_kb, lit(1024))
    pool_pct = rounded_ratio(col("page_count") * 100, col("pool"))
    return lookup_join(group_counts, pool_totals, ["host"]).select(
        *group_counts.columns,
        size_mb.cast("decimal(20,2)").alias("size_mb"),
        pool_pct.cast("decimal(5,2)").alias("pool_pct"),
    )


def _group_key(breakdown: str) -> Column:
    """Return a page's grouping key for a breakdown, or null if the page is excluded from it."""
    group_cols = BREAKDOWNS[breakdown]
    labels = (
        when(lit(name in group_cols), col(name)).alias(name) for name in LABEL_COLUMNS
    )
    is_included = all_of(
        col(name).isNotNull() for name in group_cols if name != "page_type"
    )
    return when(is_included, struct(lit(breakdown).alias("breakdown"), *labels))
