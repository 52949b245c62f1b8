"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.cycles import MAX_EDGES_PER_TASK_SETTING
from tallyhouse.operators.joins import TILE_ROWS_SETTING
from tallyhouse.operators.slicing import MIN_SLICE_ROWS_SETTING
from tallyhouse.plans.sizing import BROADCAST_BYTES_SETTING
from tallyhouse.sources.tables import SCHEMAS, table_path

# Thresholds low enough that a few hundred rows exercise the code paths for very large inputs.
LARGE_SCALE_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "4",
    TILE_ROWS_SETTING: "4",
    MAX_EDGES_PER_TASK_SETTING: "25",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    request: pytest.FixtureRequest, action: Callable[[str], Any]
) -> dict[str, Future]:
    """Run ``action`` for the ``name`` of each selected test that uses the requesting fixture.

    Small jobs are dominated by planning and scheduling overhead, so running them concurrently
    is much faster.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(action, name) for name in names}


def write_rows(path: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file using the input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_rows(table_path(str(folder), name), name, rows)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with structs as dicts and timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    left, right = (
        sorted(
            map(
                _normalize_value,
                collect_rows(data) if isinstance(data, DataFrame) else data,
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert _is_close(
            left_row, right_row
        ), f"{left_row} != {right_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(
        right
    ), f"left over: {(left[len(right) :] + right[len(left) :])[:5]}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
