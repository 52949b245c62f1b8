"""Range-partition oversized ordered groups into slices that each fit one task.

A window or a fold processes each group in a single task, which becomes a bottleneck when a key
is skewed or the whole table is one group. ``slice_groups`` detects such groups by sampling and
assigns their rows to consecutive ranges of the sort order. The sample only determines the split
points. They are embedded in the plan as literals, so a retried task assigns the same slice IDs,
and results do not depend on them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.plans.sizing import get_int_setting, parallelism

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2_000
_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order. Nulls sort last by default."""

    name: str
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        column = col(self.name)
        if self.descending:
            return (
                column.desc_nulls_last()
                if self.nulls_last
                else column.desc_nulls_first()
            )
        return column.asc_nulls_last() if self.nulls_last else column.asc_nulls_first()

    def reversed(self) -> SortKey:
        return SortKey(self.name, not self.descending, not self.nulls_last)


Order = Sequence[str | SortKey]


def desc(name: str) -> SortKey:
    """Return a descending sort key for ``name``, with nulls last."""
    return SortKey(name, descending=True)


def to_sort_keys(order: Order) -> list[SortKey]:
    """Normalize a sort order to ``SortKey`` objects, treating plain column names as ascending."""
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def to_sort_columns(order: Order) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [key.column() for key in to_sort_keys(order)]


@dataclass(frozen=True)
class SlicedGroups:
    """Rows with a slice ID in ``SLICE_COLUMN`` that increases in sort order within split groups.

    All rows of an unsplit group share one slice ID. ``cut_count`` is the number of split points,
    or 0 if no group is split. Both it and ``task_count`` are bounded by a small multiple of the
    session's parallelism, regardless of data size.
    """

    rows: DataFrame
    keys: list[str]
    order: list[SortKey]
    is_split: Column
    cut_count: int
    task_count: int

    @property
    def split_rows(self) -> DataFrame:
        return self.rows.filter(self.is_split)

    @property
    def whole_rows(self) -> DataFrame:
        return self.rows.filter(~self.is_split)

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by slice ID. Hash partitioning could put several large slices in one task."""
        if self.cut_count:
            return sliced_df.repartitionById(self.task_count, SLICE_COLUMN)
        return sliced_df.repartition(*self.keys, SLICE_COLUMN)


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    min_rows: int = DEFAULT_MIN_SLICE_ROWS,
) -> SlicedGroups:
    """Assign slice IDs so that no (keys, slice) group greatly exceeds the target rows per task.

    Rows that tie in ``order`` share a slice, so end the order with a unique tiebreaker. ``df`` is
    read twice here and again by the caller; materialize it first if it is expensive to compute.
    The target slice size is at least ``min_rows``, which the session config can override.
    """
    keys, order = list(keys), to_sort_keys(order)
    group_hash = xxhash64(lit(0), *keys)
    full_order = [*to_sort_keys(keys), *order]
    row_count = df.count()
    rows_per_slice = _target_rows_per_slice(df.sparkSession, row_count, min_rows)
    task_count = math.ceil(row_count / rows_per_slice)
    split_group_hashes, split_points = [], []
    if task_count > 2:
        split_group_hashes, split_points = _choose_split_points(
            df, group_hash, full_order, rows_per_slice, task_count
        )

    is_split = group_hash.isin(split_group_hashes)
    if keys and not split_points:
        slice_id = lit(0)
    else:
        split_points_schema = ArrayType(
            df.select([key.name for key in full_order]).schema
        )
        split_points_array = from_json(
            lit(f"[{','.join(split_points)}]"), split_points_schema
        )
        slice_id = _count_split_points_up_to_row(
            split_points_array, len(split_points), full_order
        )
        if keys:
            hash_partition_id = pmod(group_hash, lit(task_count)).cast("int")
            slice_id = when(is_split, slice_id).otherwise(hash_partition_id)
    return SlicedGroups(
        df.withColumn(SLICE_COLUMN, slice_id),
        keys,
        order,
        is_split,
        len(split_points),
        task_count,
    )


def _target_rows_per_slice(spark: SparkSession, row_count: int, min_rows: int) -> int:
    effective_min_rows = get_int_setting(spark, MIN_SLICE_ROWS_SETTING, min_rows)
    return max(
        effective_min_rows,
        math.ceil(row_count / (_SLICES_PER_TASK * parallelism(spark))),
    )


def _choose_split_points(
    df: DataFrame,
    group_hash: Column,
    order: list[SortKey],
    rows_per_slice: int,
    slice_count: int,
) -> tuple[list[int], list[str]]:
    """Return the hashes of the groups to split and their sorted, JSON-encoded split points."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sort_cols = [key.name for key in order]
    sort_key_json = to_json(
        struct(*sort_cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
    sampled_rows = (
        df.select(sort_cols)
        .sample(stride / rows_per_slice, seed=0)
        .orderBy(to_sort_columns(order))
        .limit(2 * stride * slice_count)
        .select(group_hash.alias("group"), sort_key_json.alias("point"))
        .collect()
    )
    split_group_hashes, split_points = [], []
    for hash_value, group_rows in itertools.groupby(
        sampled_rows, key=lambda row: row.group
    ):
        sampled_points = [row.point for row in group_rows]
        if len(sampled_points) >= 2 * stride:
            split_group_hashes.append(hash_value)
            split_points.extend(sampled_points[stride::stride])
    return split_group_hashes, split_points


def _count_split_points_up_to_row(
    split_points: Column, num_split_points: int, order: list[SortKey]
) -> Column:
    """Count the split points at or before the current row using binary search."""

    def advance(position: Column, step: Column) -> Column:
        split_point = get(split_points, position + step - 1)
        should_advance = split_point.isNotNull() & _is_at_or_before_row(
            split_point, order
        )
        return when(should_advance, position + step).otherwise(position)

    steps = [1 << bit for bit in reversed(range(max(num_split_points, 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _is_at_or_before_row(split_point: Column, order: list[SortKey]) -> Column:
    result = lit(True)
    for key in reversed(order):
        split_value = split_point[key.name]
        row_value = col(key.name)
        precedes_by_value = (
            split_value > row_value if key.descending else split_value < row_value
        )
        precedes_by_null = (
            row_value.isNull() if key.nulls_last else split_value.isNull()
        )
        result = when(split_value.eqNullSafe(row_value), result).otherwise(
            coalesce(precedes_by_value, precedes_by_null)
        )
    return result
