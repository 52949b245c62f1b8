"""Table aliases, table migration and multi-dataset reads."""

from __future__ import annotations

import fnmatch
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.comparison import verify_same_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish


class TableAlias:
    """A persistent pointer to a table. Each switch writes one small new file, so it is atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def target(self, switches_ago: int = 0) -> str | None:
        """Return the current or an earlier target path, or None if there is no such version."""
        version_files = self._folder.names()
        if switches_ago >= len(version_files):
            return None
        return json.loads(self._folder.read_text(version_files[-1 - switches_ago]))[
            "target"
        ]

    def point_to(self, target: str) -> None:
        if self.target() != target:
            name = f"{len(self._folder.names()):08d}.json"
            self._folder.write_text(name, json.dumps({"target": target}))

    def roll_back(self) -> None:
        """Point the alias back to its previous target."""
        self.point_to(self._required_target(switches_ago=1))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current target. Pass ``schema`` for a partitioned table that may be empty."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._required_target())

    def _required_target(self, switches_ago: int = 0) -> str:
        target = self.target(switches_ago)
        if target is None:
            raise LookupError(f"the alias {self._folder.path} has no such target")
        return target


def migrate_table(
    alias: TableAlias,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    preserved_columns: Sequence[str],
) -> None:
    """Write the transformed table to ``path``, verify it and switch the alias.

    ``preserved_columns`` should include the key and must be unchanged by ``transform``. Readers
    use the old version until verification passes, and it is retained for ``TableAlias.roll_back``.
    """
    if alias.target() == path:
        return
    source = alias.read()
    migrated = publish(transform(source), path)
    verify_same_rows(
        source.select(*preserved_columns),
        migrated.select(*preserved_columns),
        f"migration to {path}",
    )
    alias.point_to(path)


def read_datasets(
    spark: SparkSession, locations: Sequence[str], pattern: str
) -> DataFrame:
    """Union the tables in ``locations`` that match the glob, adding each name as ``dataset``."""
    datasets = [
        spark.read.parquet(f"{location}/{name}").withColumn("dataset", lit(name))
        for location in locations
        for name in Folder(spark, location).names()
        if fnmatch.fnmatchcase(name, pattern)
    ]
    if not datasets:
        raise FileNotFoundError(f"no dataset matches {pattern!r} in {list(locations)}")
    return union_all(datasets)
