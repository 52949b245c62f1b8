"""Compare two tables cell by cell or by checksum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tallyhouse.errors import VerificationError
from tallyhouse.functions.numbers import widen_to_decimal

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a cell-level diff of two tables with the same columns and unique ``keys``.

    Returns the keys, ``column_name``, ``change_kind`` and the values as strings in ``old_value``
    and ``new_value``. An ``added`` or ``removed`` row lists all its non-key columns; a
    ``changed`` row lists those that differ under null-safe equality.
    """
    value_columns = [name for name in old_df.columns if name not in keys]
    joined_df = old_df.select(*keys, struct(*value_columns).alias("old")).join(
        new_df.select(*keys, struct(*value_columns).alias("new")), list(keys), "full"
    )
    old_row, new_row = col("old"), col("new")
    change_kind = when(old_row.isNull(), "added").when(new_row.isNull(), "removed")

    def diff_cell(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            change_kind.when(~old_row[name].eqNullSafe(new_row[name]), "changed").alias(
                "change_kind"
            ),
            old_row[name].cast("string").alias("old_value"),
            new_row[name].cast("string").alias("new_value"),
        )

    return (
        joined_df.filter(~old_row.eqNullSafe(new_row))
        .select(*keys, inline(array(*map(diff_cell, value_columns))))
        .filter(col("change_kind").isNotNull())
    )


def compute_checksums(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` per group, ignoring row and column order."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), F.sum(_row_hash(df)).alias("checksum")
    )


def verify_same_rows(expected: DataFrame, actual: DataFrame, description: str) -> None:
    """Raise ``VerificationError`` if row counts or checksums differ. Neither input is shuffled."""
    expected_summary, actual_summary = (
        compute_checksums(expected).unionByName(compute_checksums(actual)).collect()
    )
    if expected_summary != actual_summary:
        raise VerificationError(
            f"{description}: the content differs ({expected_summary.row_count} against {actual_summary.row_count} rows)"
        )


def _row_hash(df: DataFrame) -> Column:
    fields = sorted(df.schema, key=lambda field: field.name)
    return widen_to_decimal(
        xxhash64(
            *(part for f in fields for part in _hash_inputs(col(f.name), f.dataType))
        )
    )


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Return the expressions to hash, including null flags because Spark's hashes skip nulls."""
    if isinstance(data_type, StructType):
        parts = [
            part for f in data_type for part in _hash_inputs(value[f.name], f.dataType)
        ]
    elif isinstance(data_type, ArrayType | MapType | VariantType):
        parts = [to_json(value, _LOSSLESS_JSON_OPTIONS)]
    else:
        parts = [value]
    return [value.isNull(), *parts]
