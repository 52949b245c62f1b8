"""Non-equi joins: as-of joins and interval overlap joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.ranges import is_nonempty
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.series import explode_series
from tallyhouse.operators.slicing import SortKey
from tallyhouse.operators.windows import (
    RunningAggregate,
    running_max,
    running_sum,
    with_windows,
)
from tallyhouse.plans.lineage import materialize

_BLOCK_SIZE = 32


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    on: str,
    value: str,
    *,
    pick: Callable[[Column], RunningAggregate] = running_max,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """For each probe, aggregate ``value`` with ``pick`` over same-key events up to its position.

    Both sides have ``keys`` and the ordering column ``on``. With ``forward``, events from the
    probe's position onwards are used instead; ``inclusive`` controls whether exact matches count.
    For a "latest event" lookup, make ``value`` a struct whose first field is the position.
    A probe with a null position matches no events. Both sides are unioned and sorted rather than
    joined pairwise. They are read several times, so materialize expensive inputs first.
    """
    timeline = union_all(
        [
            probes.withColumns(
                {"_is_probe": lit(True), "_tie": xxhash64(*probes.columns)}
            ),
            events.filter(col(on).isNotNull()).select(
                *keys,
                on,
                value,
                lit(False).alias("_is_probe"),
                xxhash64(value).alias("_tie"),
            ),
        ]
    )
    order = [
        SortKey(on, descending=forward, nulls_last=False),
        SortKey("_is_probe", descending=not inclusive),
        "_tie",
    ]
    windowed_df = with_windows(timeline, keys, order, _picked=pick(col(value)))
    return windowed_df.filter("_is_probe").select(
        *probes.columns, col("_picked").alias(value)
    )


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join left and right rows that have equal keys and overlapping intervals.

    Intervals are half-open, [``lo``, ``hi``), and a null bound is unbounded. Rows must be
    distinct. The result has ``keys``, both rows as the structs ``left`` and ``right``, and their
    intersection as ``lo`` and ``hi``. The cost is proportional to the input plus output size,
    regardless of interval length or density.
    """
    intervals = union_all(
        [_pack_intervals(left, keys, "left"), _pack_intervals(right, keys, "right")]
    )
    is_left = col("_row.left").isNotNull()
    pairs = _join_on_contained_starts(
        intervals, keys, side=is_left, partner_side=~is_left
    )
    return pairs.select(
        *keys,
        coalesce("_earlier.left", "_later.left").alias("left"),
        coalesce("_earlier.right", "_later.right").alias("right"),
        *_interval_intersection(),
    )


def overlap_self_join(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return each pair of distinct rows with equal keys and overlapping intervals exactly once.

    The schema is as in ``overlap_join``; ``left`` is the row with the lower ``id_column``.
    """
    match_all = lit(True)
    pairs = _join_on_contained_starts(
        _pack_intervals(df, keys, "row"), keys, side=match_all, partner_side=match_all
    )
    earlier = col("_earlier.row")
    later = col("_later.row")
    is_in_id_order = earlier[id_column] < later[id_column]
    return pairs.select(
        *keys,
        when(is_in_id_order, earlier).otherwise(later).alias("left"),
        when(is_in_id_order, later).otherwise(earlier).alias("right"),
        *_interval_intersection(),
    )


def _pack_intervals(df: DataFrame, keys: Sequence[str], struct_name: str) -> DataFrame:
    return df.filter(is_nonempty(col("lo"), col("hi"))).select(
        *keys, struct("lo", "hi", struct(*df.columns).alias(struct_name)).alias("_row")
    )


def _interval_intersection() -> list[Column]:
    return [col("_later.lo").alias("lo"), least("_earlier.hi", "_later.hi").alias("hi")]


def _join_on_contained_starts(
    intervals: DataFrame, keys: Sequence[str], side: Column, partner_side: Column
) -> DataFrame:
    """Join each interval (``_earlier``) to those on ``partner_side`` that start in it (``_later``).

    Two intervals overlap if and only if one starts inside the other. Once each side's start
    points are ranked, an interval's matches form a contiguous range of ranks, which can be
    fetched with an equi-join on small blocks of ranks.
    """
    bounds = materialize(_rank_bounds(intervals, keys, side))

    def running_start_count(is_side_a: Column) -> Column:
        return when(is_side_a, col("_starts_a")).otherwise(col("_starts_b"))

    def to_block_id(rank: Column) -> Column:
        return call_function("div", rank, lit(_BLOCK_SIZE))

    starts = bounds.filter("_is_start").select(
        *keys,
        side.alias("_side"),
        to_block_id(running_start_count(side)).alias("_block"),
        running_start_count(side).alias("_number"),
        col("_row").alias("_later"),
    )
    rank_ranges = (
        bounds.groupBy(*keys, "_row")
        .agg(
            (F.min(running_start_count(partner_side)) + 1).alias("_first"),
            F.max(running_start_count(partner_side)).alias("_last"),
        )
        .filter(col("_first") <= col("_last"))
        .withColumn("_side", partner_side)
        .withColumnRenamed("_row", "_earlier")
    )
    blocks = explode_series(
        rank_ranges, "_block", to_block_id(col("_first")), to_block_id(col("_last"))
    )
    return lookup_join(blocks, starts, [*keys, "_side", "_block"], "inner").filter(
        col("_number").between(col("_first"), col("_last"))
    )


def _rank_bounds(intervals: DataFrame, keys: Sequence[str], side: Column) -> DataFrame:
    """Return one row per interval bound, with a running count of start points for each side."""
    lo, hi = col("_row.lo"), col("_row.hi")

    def build_bound(point: Column, infinity_sign: int, is_start: bool) -> Column:
        return struct(
            when(point.isNull(), infinity_sign).otherwise(0).alias("_infinity"),
            point.alias("_point"),
            lit(is_start).alias("_is_start"),
        )

    bounds = materialize(intervals).select(
        "*",
        xxhash64("_row").alias("_tie"),
        inline(array(build_bound(lo, -1, True), build_bound(hi, 1, False))),
    )
    is_start = col("_is_start")
    return with_windows(
        bounds,
        keys,
        ["_infinity", "_point", "_is_start", "_tie"],
        _starts_a=running_sum((is_start & side).cast("int")),
        _starts_b=running_sum((is_start & ~side).cast("int")),
    ).drop("_infinity", "_point", "_tie")
