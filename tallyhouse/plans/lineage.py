"""Avoid recomputation with reliable checkpoints and columns that are evaluated only once."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it can be read multiple times without recomputation."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimizer inlines a column's expression into every filter on it, so a document would be
    reparsed for each predicate. Emitting the columns from a generator blocks predicate pushdown.
    """
    temp_columns = {f"_pinned_{name}": column for name, column in columns.items()}
    output_struct = struct(*(col(f"_pinned_{name}").alias(name) for name in columns))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(temp_columns).select(
        *passthrough_cols, inline(array(output_struct))
    )
