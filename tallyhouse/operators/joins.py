"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.logic import all_of
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import (
    fits_broadcast,
    get_int_setting,
    is_auto_broadcast,
    parallelism,
)

TILE_ROWS_SETTING = "spark.tallyhouse.tileRows"
DEFAULT_TILE_ROWS = 1_000

_HOT_KEY_MIN_FRACTION = 0.01
_HOT_KEY_SAMPLE_FRACTION = 0.05
_SALTS_PER_TASK = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    Skew is left to adaptive query execution, which splits hot keys only when both sides are
    shuffled for the join itself. A plain join with a per-key aggregate would reuse the aggregate's
    partitioning instead. The null-safe condition gives both sides their own shuffle, and prevents
    downstream stages from inheriting the skewed partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key, salting hot keys.

    Unless ``lookup_df`` is small enough to broadcast, up to 100 hot keys are detected in a sample
    of ``df``, or of ``keys_like``, an optional cheaper source of the same keys. Their rows are
    distributed across all tasks by hashing the ID column ``spread_by``, and their lookup rows are
    replicated for each salt. ``how`` must not preserve unmatched ``lookup_df`` rows.
    """
    if is_auto_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    # Equal keys produce the same hash only if they have the same type on both sides.
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    num_salts = _SALTS_PER_TASK * parallelism(df.sparkSession)
    key_sample = (
        (df if keys_like is None else keys_like)
        .select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, 0)
    )
    hot_hashes = (
        key_sample.select(key_hash.alias("hash"))
        .freqItems(["hash"], _HOT_KEY_MIN_FRACTION)
        .first()
    )
    is_hot = key_hash.isin(hot_hashes[0])
    row_salt = when(is_hot, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_df = df.withColumn("_salt", row_salt)
    salted_lookup_df = lookup_df.withColumn("_salt", exploded_salts)
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe many-to-many inner join, splitting high-fanout keys across tasks.

    A key with a few thousand rows on both sides has a small input but yields millions of matches,
    which adaptive query execution cannot detect. Its matches are split into tiles of about
    ``spark.tallyhouse.tileRows`` squared, and each tile is joined separately. Both sides are
    read twice and must share no column besides ``keys``.
    """
    tile_rows = get_int_setting(left.sparkSession, TILE_ROWS_SETTING, DEFAULT_TILE_ROWS)
    grids = materialize(_compute_tile_grids(left, right, keys, tile_rows))
    if grids.isEmpty():
        return lookup_join(left, right, keys, "inner")

    def assign_tiles(
        df: DataFrame, band_column: str, other_band_column: str
    ) -> DataFrame:
        num_bands, num_other_bands = (
            coalesce(f"{axis}s", lit(1)) for axis in (band_column, other_band_column)
        )
        return lookup_join(df, grids, keys).select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_bands).alias(band_column),
            explode(sequence(lit(0), num_other_bands - 1)).alias(other_band_column),
        )

    tile_keys = ["_left_band", "_right_band"]
    tiled_left = assign_tiles(left, *tile_keys).hint("merge")
    return lookup_join(
        tiled_left,
        assign_tiles(right, *reversed(tile_keys)),
        [*keys, *tile_keys],
        "inner",
    ).drop(*tile_keys)


def probe_join(
    df: DataFrame, probes: DataFrame, keys: Sequence[str], is_small: bool | None = None
) -> DataFrame:
    """Inner join a large table to a batch of ``probes``, where both sides may be skewed.

    ``probes`` is broadcast if it is small; its size is measured unless ``is_small`` is given.
    Otherwise the join is tiled. Null keys never match, and the inputs may share only key columns.
    """
    if fits_broadcast(probes) if is_small is None else is_small:
        return df.join(broadcast(probes), list(keys))
    return tiled_join(df, probes.dropna(subset=list(keys)), keys)


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Compute the number of bands per side for each key whose join output exceeds one tile."""
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, lit(False).alias("_is_left"))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("_is_left").cast("double").alias("_left_rows"),
        count_if(~col("_is_left")).cast("double").alias("_right_rows"),
    )
    left_count = col("_left_rows")
    right_count = col("_right_rows")

    def count_bands(row_count: Column, other_row_count: Column) -> Column:
        return ceil(row_count * least(other_row_count, lit(tile_rows)) / tile_rows**2)

    return key_counts.filter(left_count * right_count > tile_rows**2).select(
        *keys,
        count_bands(left_count, right_count).alias("_left_bands"),
        count_bands(right_count, left_count).alias("_right_bands"),
    )
