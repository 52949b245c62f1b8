"""Table constraint validation. As in SQL, nulls violate only NOT NULL constraints."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, length, lit, when

from tallyhouse.operators.joins import salted_join

LOADED = "loaded"
ORPHAN = "orphan"


@dataclass(frozen=True)
class Check:
    """A row-level constraint. ``is_broken`` is true for rows that violate it."""

    name: str
    is_broken: Column


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` to the unique column of the same name in ``parent``."""

    column: str
    parent: DataFrame


def not_null(name: str, column: str) -> Check:
    return Check(name, col(column).isNull())


def max_length(name: str, column: str, max_code_points: int) -> Check:
    return Check(name, length(column) > max_code_points)


def one_of(name: str, column: str, allowed: Collection[str]) -> Check:
    return Check(name, ~col(column).isin(*allowed))


def in_range(
    name: str, column: str, min_value: int, max_value: int | None = None
) -> Check:
    return Check(name, (col(column) < min_value) | (col(column) > lit(max_value)))


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, with the check's name in ``rule``."""
    failed_checks = array(*(when(check.is_broken, check.name) for check in checks))
    return df.withColumn("rule", explode(failed_checks)).filter(col("rule").isNotNull())


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return all rows with duplicate non-null ``keys``."""
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1)
    return salted_join(df, duplicate_keys, keys, "left_semi", spread_by=id_column)


def find_orphans(df: DataFrame, foreign_key: ForeignKey, id_column: str) -> DataFrame:
    """Return the rows whose non-null foreign key has no matching parent row."""
    join_keys = [foreign_key.column]
    parent_keys = foreign_key.parent.select(join_keys)
    return salted_join(
        df.dropna(subset=join_keys),
        parent_keys,
        join_keys,
        "left_anti",
        spread_by=id_column,
    )


def with_outcome(
    df: DataFrame,
    checks: Sequence[Check],
    foreign_keys: Sequence[ForeignKey],
    id_column: str,
) -> DataFrame:
    """Add ``outcome``: the first failed check, ``ORPHAN`` for a missing parent, else ``LOADED``."""
    outcomes = [when(check.is_broken, check.name) for check in checks]
    joined_df = df
    for foreign_key in foreign_keys:
        column = foreign_key.column
        match_flag = f"_found_{foreign_key.column}"
        parent_keys = foreign_key.parent.select(column, lit(True).alias(match_flag))
        joined_df = salted_join(
            joined_df, parent_keys, [column], "left", spread_by=id_column, keys_like=df
        )
        outcomes.append(
            when(col(column).isNotNull() & col(match_flag).isNull(), ORPHAN)
        )
    return joined_df.select(
        *df.columns, coalesce(*outcomes, lit(LOADED)).alias("outcome")
    )
