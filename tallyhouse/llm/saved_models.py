"""Save and load fitted models so that later sessions can reuse them without refitting.

A model consists of small arrays, which are sent to every task, and any number of tables that grow
with the corpus. The arrays are written last, so their presence marks a complete model directory.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import OutputConflictError
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish


def save_model(
    spark: SparkSession,
    path: str,
    parts: Mapping[str, Mapping[str, ArrayLike]],
    **tables: DataFrame,
) -> None:
    """Write each part's named arrays and the ``tables`` to ``path``, which must not exist yet."""
    if Folder(spark, path).exists():
        raise OutputConflictError(f"{path} exists; save each model to a new folder")
    for name, df in tables.items():
        publish(df, f"{path}/{name}")
    serialized = pa.table(
        {"part": list(parts), "arrays": list(map(_serialize_arrays, parts.values()))}
    )
    publish(spark.createDataFrame(serialized).coalesce(1), f"{path}/arrays")


def load_parts(
    spark: SparkSession, path: str
) -> dict[str, dict[str, np.ndarray | float]]:
    """Load the ``parts`` written by ``save_model``, without using pickle."""
    rows = spark.read.parquet(f"{path}/arrays").collect()
    return {part: _deserialize_arrays(arrays) for part, arrays in rows}


def _serialize_arrays(arrays: Mapping[str, ArrayLike]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialize_arrays(serialized: bytes) -> dict[str, np.ndarray | float]:
    with np.load(io.BytesIO(serialized), allow_pickle=False) as arrays:
        return {
            name: values if values.ndim else values.item()
            for name, values in arrays.items()
        }
