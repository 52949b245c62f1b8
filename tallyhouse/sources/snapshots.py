"""Incremental backups of a partitioned table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.comparison import compute_checksums, verify_same_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.sources.layout import publish_compacted, with_file_counts
from tallyhouse.sources.parquet import publish

_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class SnapshotRepository:
    """A store of named snapshots that share unchanged partitions.

    A snapshot is a manifest with a checksum for each value of the ``partition`` column. Its
    ``stored_in`` column names the snapshot that holds the partition's data. The manifest is
    written last, so any snapshot that has one is complete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def take(self, name: str, df: DataFrame, previous: str | None = None) -> DataFrame:
        """Snapshot ``df``, copying partitions changed since ``previous``; return the manifest."""
        manifest = compute_checksums(df, [self.partition])
        if previous is None:
            manifest = manifest.withColumn("stored_in", lit(name))
        else:
            manifest = lookup_join(manifest, self.manifest(previous), manifest.columns)
        manifest = materialize(manifest.fillna(name, ["stored_in"]))
        changed_partitions = manifest.filter(col("stored_in") == name)
        self._publish(df, f"{self.path}/data/stored_in={name}", changed_partitions)
        return publish(manifest, self._manifest_path(name))

    def manifest(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._manifest_path(name))

    def restore(
        self, name: str, path: str, predicate: Column | None = None
    ) -> DataFrame:
        """Restore partitions matching ``predicate`` to ``path`` and verify their checksums."""
        predicate = lit(True) if predicate is None else predicate
        manifest = self.manifest(name).filter(predicate)
        stored_schema = StructType(
            [*self.schema, StructField("stored_in", StringType())]
        )
        stored = (
            self.spark.read.schema(stored_schema)
            .parquet(f"{self.path}/data")
            .filter(predicate)
        )
        locations = broadcast_if_small(manifest.select(self.partition, "stored_in"))
        snapshot_df = lookup_join(stored, locations, locations.columns, "left_semi")
        restored = self._publish(
            snapshot_df.select(self.schema.fieldNames()), path, manifest
        )
        verify_same_rows(
            manifest.drop("stored_in"),
            compute_checksums(restored, [self.partition]),
            f"restore of {name}",
        )
        return restored

    def _publish(self, df: DataFrame, path: str, manifest: DataFrame) -> DataFrame:
        file_counts = with_file_counts(manifest, lit(_ROWS_PER_FILE))
        return publish_compacted(df, path, [self.partition], file_counts)

    def _manifest_path(self, name: str) -> str:
        return f"{self.path}/manifests/{name}"
