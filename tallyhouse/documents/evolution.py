"""Schema evolution: add columns to a stored collection without rewriting existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.errors import SchemaChangeError
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish

_VERSION_PARTITION_PREFIX = "schema_version="


class EvolvingCollection:
    """A collection partitioned by schema version. Each partition keeps its original schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def append(self, version: int, df: DataFrame) -> None:
        """Write the partition for ``version``; raise ``SchemaChangeError`` on a column type change."""
        new_types = dict(df.dtypes)
        for partition in self._generations():
            for name, stored_type in partition.dtypes:
                if new_types.get(name, stored_type) != stored_type:
                    raise SchemaChangeError(
                        f"{name} is stored as {stored_type} and cannot become {new_types[name]}"
                    )
        publish(df, f"{self.path}/{_VERSION_PARTITION_PREFIX}{version}")

    def read(self) -> DataFrame:
        """Read all partitions with their ``schema_version``, filling missing columns with null."""
        return union_all(self._generations())

    def _generations(self) -> list[DataFrame]:
        return [
            self.spark.read.parquet(f"{self.path}/{name}").withColumn(
                "schema_version", lit(int(name.removeprefix(_VERSION_PARTITION_PREFIX)))
            )
            for name in Folder(self.spark, self.path).names()
        ]
