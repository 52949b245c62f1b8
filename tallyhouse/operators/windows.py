"""Window functions that stay parallel for skewed groups and unpartitioned windows.

Each function runs as a regular window within a slice of its group and needs little data from
other slices: running aggregates use one prefix aggregate per slice, and bounded window functions
use copies of the few rows next to each slice boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.slicing import (
    SLICE_COLUMN,
    Order,
    SlicedGroups,
    SortKey,
    slice_groups,
    to_sort_columns,
    to_sort_keys,
)
from tallyhouse.plans.lineage import materialize

_IS_COPY_COLUMN = "_is_copy"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the group's first row to the current row.

    ``aggregate`` must also be able to merge its own partial results. ``combine`` merges the result
    of all preceding slices (null if there are none) with that of the current slice.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class BoundedWindowFunction:
    """A window expression that reads at most ``before`` preceding and ``after`` following rows."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda prefix, current: coalesce(prefix + current, current, prefix),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def lag(value: Column | str, offset: int = 1) -> BoundedWindowFunction:
    return BoundedWindowFunction(F.lag(value, offset).over, before=offset)


def lead(value: Column | str, offset: int = 1) -> BoundedWindowFunction:
    return BoundedWindowFunction(F.lead(value, offset).over, after=offset)


def moving_average(value: Column | str, window_size: int) -> BoundedWindowFunction:
    """Average the current row and up to ``window_size - 1`` preceding rows, as a double."""

    def average_over(window: WindowSpec) -> Column:
        frame = window.rowsBetween(1 - window_size, Window.currentRow)
        return try_divide(
            F.sum(value).over(frame).cast("double"), count(value).over(frame)
        )

    return BoundedWindowFunction(average_over, before=window_size - 1)


def with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    /,
    **functions: RunningAggregate | BoundedWindowFunction,
) -> DataFrame:
    """Add one column per named window function, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a group. With no keys the whole table is one group.
    """
    return with_sliced_windows(slice_groups(df, keys, order), **functions)


def with_sliced_windows(
    groups: SlicedGroups, /, **functions: RunningAggregate | BoundedWindowFunction
) -> DataFrame:
    """Add window columns like ``with_windows``, for groups that are already sliced."""
    running_aggs = {
        name: f for name, f in functions.items() if isinstance(f, RunningAggregate)
    }
    bounded_functions = {
        name: f for name, f in functions.items() if isinstance(f, BoundedWindowFunction)
    }

    window = Window.partitionBy(*groups.keys, SLICE_COLUMN).orderBy(
        to_sort_columns(groups.order)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_original_row = ~col(_IS_COPY_COLUMN)
    window_exprs = {name: f.over(window) for name, f in bounded_functions.items()} | {
        name: f.aggregate(when(is_original_row, f.value)).over(running_window)
        for name, f in running_aggs.items()
    }
    partitioned_df = groups.distribute(
        _with_boundary_rows(groups, list(bounded_functions.values()))
    )
    result_df = partitioned_df.withColumns(window_exprs).filter(is_original_row)
    if running_aggs and groups.cut_count:
        result_df = _merge_prefix_aggregates(result_df, groups, running_aggs)
    passthrough_cols = (
        name for name in groups.rows.columns if name not in (SLICE_COLUMN, *functions)
    )
    return result_df.select(*passthrough_cols, *functions)


def _with_boundary_rows(
    groups: SlicedGroups, functions: list[BoundedWindowFunction]
) -> DataFrame:
    """Add copies of the boundary rows that ``functions`` need from neighboring slices."""
    df = groups.rows.withColumn(_IS_COPY_COLUMN, lit(False))
    if not groups.cut_count:
        return df
    if max_preceding := max((function.before for function in functions), default=0):
        df = df.unionByName(_copy_tails_forward(groups, groups.order, max_preceding))
    if max_following := max((function.after for function in functions), default=0):
        reverse_order = [key.reversed() for key in groups.order]
        df = df.unionByName(_copy_tails_forward(groups, reverse_order, max_following))
    return df


def _copy_tails_forward(
    groups: SlicedGroups, order: list[SortKey], overlap: int
) -> DataFrame:
    """Copy each slice's last ``overlap`` rows to every later slice within ``overlap`` rows."""
    reverse_order = [key.reversed() for key in order]
    tails_df = top_per_group(
        groups.split_rows, [*groups.keys, SLICE_COLUMN], reverse_order, overlap
    )
    following_window = (
        Window.partitionBy(*groups.keys)
        .orderBy(to_sort_columns(order))
        .rowsBetween(1, overlap)
    )
    return (
        tails_df.withColumn(
            "_targets", collect_set(SLICE_COLUMN).over(following_window)
        )
        .withColumn(SLICE_COLUMN, explode(array_remove("_targets", col(SLICE_COLUMN))))
        .drop("_targets")
        .withColumn(_IS_COPY_COLUMN, lit(True))
    )


def _merge_prefix_aggregates(
    df: DataFrame, groups: SlicedGroups, functions: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Combine each slice's running values with the aggregate of its group's preceding slices."""
    slice_keys = [*groups.keys, SLICE_COLUMN]
    slice_aggs_df = groups.split_rows.groupBy(slice_keys).agg(
        *(f.aggregate(f.value).alias(name) for name, f in functions.items())
    )
    preceding_window = (
        Window.partitionBy(*groups.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs_df = slice_aggs_df.withColumns(
        {
            f"_{name}": f.aggregate(col(name)).over(preceding_window)
            for name, f in functions.items()
        }
    ).drop(*functions)
    # Safe to broadcast: one row per slice, and the session's parallelism bounds the slice count.
    return lookup_join(df, broadcast(prefix_aggs_df), slice_keys).withColumns(
        {
            name: f.combine(col(f"_{name}"), col(name)).cast(df.schema[name].dataType)
            for name, f in functions.items()
        }
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group that sort strictly before it.

    Ties are pre-aggregated before sorting, so frequent values do not cause skew.
    ``df`` is read twice.
    """
    rank_keys = [*keys, *(key.name for key in to_sort_keys(order))]
    tie_counts_df = materialize(df.groupBy(rank_keys).agg(count("*").alias("_ties")))
    ranks_df = with_windows(
        tie_counts_df, keys, order, _through=running_sum(col("_ties"))
    ).select(
        struct(*rank_keys).alias("_tie"),
        (col("_through") - col("_ties") + 1).alias(output_col),
    )
    keyed_df = df.withColumns({"_tie": struct(*rank_keys), "_row": F.hash(*df.columns)})
    return salted_join(keyed_df, ranks_df, ["_tie"], "left", spread_by="_row").drop(
        "_tie", "_row"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in the ``rank`` column if given.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark reduces each input
    partition to its top rows before the shuffle. Larger limits use sliced windows.
    """
    rank_col = rank or "_rank"
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        ranked_df = with_windows(df, keys, order, **{rank_col: row_number()})
    else:
        window = Window.partitionBy(*keys).orderBy(to_sort_columns(order))
        candidates_df = df if keys else df.orderBy(to_sort_columns(order)).limit(limit)
        ranked_df = candidates_df.withColumn(rank_col, F.row_number().over(window))
    return ranked_df.filter(col(rank_col) <= limit).drop("_rank")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group, sorted by ``order``."""
    return top_per_group(df, keys, order, 1)
