"""Tests for write-once tables, partition layouts, aliases, snapshots and batch tables."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from tallyhouse.errors import SchemaChangeError, VerificationError
from tallyhouse.jobs.activity.storage import YEARLY_PARTITIONS
from tallyhouse.jobs.fleet.log_storage import apply_log_retention
from tallyhouse.plans.lineage import get_checkpoint_dir
from tallyhouse.sources.aliases import TableAlias, migrate_table
from tallyhouse.sources.batches import BatchTable, MergeOnReadTable
from tallyhouse.sources.layout import (
    PartitionedTable,
    publish_compacted,
    with_file_counts,
)
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.snapshots import SnapshotRepository
from tallyhouse.sources.tables import load_table
from tests.plan_summary import PlanSummary
from tests.support import assert_same_rows, collect_rows


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = tmp_path / "numbers"
    with pytest.raises(PySparkException):
        publish(spark.range(9).filter("assert_true(id < 8) IS NULL"), str(path))
    assert not path.exists()
    publish(spark.range(2), str(path))
    assert_same_rows(publish(spark.range(5), str(path)), [(0,), (1,)])


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///work"


def test_range_partitions_are_pruned_and_can_be_dropped(spark, awkward_dir, tmp_path):
    log_df = load_table(spark, awkward_dir, "activity_log")
    table = PartitionedTable(
        spark, str(tmp_path / "log"), log_df.schema, {"year": YEARLY_PARTITIONS}
    )
    table.write(log_df, ["log_id"])
    period = date(2023, 12, 1), date(2024, 12, 31)
    result_df = table.read_between("activity_date", *period)
    assert "IN (p2023,p2024)" in PlanSummary.of(result_df).partition_filters
    assert_same_rows(
        result_df.drop("year"), log_df.filter(col("activity_date").between(*period))
    )

    mtimes_before = get_file_mtimes(tmp_path)
    table.drop_partition("year", "p2023")
    assert_same_rows(
        table.read().drop("year"), log_df.filter(year("activity_date") != 2023)
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_alias_switches_only_after_migration_is_verified(spark, tmp_path):
    alias = TableAlias(spark, str(tmp_path / "alias"))
    v1_path = str(tmp_path / "v1")
    publish(
        spark.createDataFrame([(1, "x", None)], "id int, a string, b string"), v1_path
    )
    alias.point_to(v1_path)
    with pytest.raises(VerificationError):
        migrate_table(
            alias, str(tmp_path / "bad"), lambda df: df.toDF("id", "b", "a"), ["a", "b"]
        )
    assert alias.target() == v1_path

    migrate_table(alias, str(tmp_path / "v2"), lambda df: df.drop("b"), ["id", "a"])
    assert alias.read().columns == ["id", "a"]
    alias.roll_back()
    assert_same_rows(alias.read(), [(1, "x", None)])


def test_retention_compacts_old_partitions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    report = collect_rows(
        apply_log_retention(spark, awkward_dir, out_dir=str(tmp_path))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    partition_dirs = [
        (path.parent.parent.name, path.parent.name) for path in mtimes_before
    ]
    retained_dirs = [
        (f"tier={tier}", f"log_date={day}") for day, _, tier, _, rows in report if rows
    ]
    assert sorted(partition_dirs) == sorted(retained_dirs) and len(retained_dirs) < len(
        report
    )
    assert_same_rows(
        apply_log_retention(spark, awkward_dir, out_dir=str(tmp_path)), report
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_snapshots_share_unchanged_partitions_and_stay_restorable(spark, tmp_path):
    snapshots = {
        "mon": [("a", 1), ("b", 2), ("c", 3), ("n", None)],
        "tue": [("a", 1), ("B", 2), ("d", 4), ("n", None)],
        "wed": [("a", 1), ("B", 2), ("d", 4), ("d", 4)],
    }
    schema = "v string, part int"
    snapshot_dfs = {
        name: spark.createDataFrame(rows, schema) for name, rows in snapshots.items()
    }
    repository = SnapshotRepository(
        spark, str(tmp_path), snapshot_dfs["mon"].schema, "part"
    )
    for previous, name in itertools.pairwise([None, *snapshots]):
        repository.take(name, snapshot_dfs[name], previous)
    copied_partitions = sorted(
        path.name for path in tmp_path.glob("data/stored_in=tue/part=*")
    )
    assert copied_partitions == ["part=2", "part=4"]
    for name, rows in snapshots.items():
        assert_same_rows(
            repository.restore(name, str(tmp_path / f"restored_{name}")), rows
        )

    # Simulate a corrupt backup by duplicating one of its data files.
    data_file = next(tmp_path.glob("data/stored_in=mon/part=1/*.parquet"))
    data_file.with_name("again.parquet").write_bytes(data_file.read_bytes())
    with pytest.raises(VerificationError):
        repository.restore("wed", str(tmp_path / "damaged"), col("part") == 1)


def test_batch_append_rejects_schema_mismatch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id int")
    with pytest.raises(SchemaChangeError):
        table.append(0, spark.range(3))
    assert table.batch_ids() == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(60_000).selectExpr("id", "if(id < 100, 'small', 'large') AS part")
    sizes_df = df.groupBy("part").agg(count("*").alias("row_count"))
    path = tmp_path / "table"
    stored_df = publish_compacted(
        df, str(path), ["part"], with_file_counts(sizes_df, lit(10**6))
    )
    file_counts = Counter(file.parent.name for file in get_file_mtimes(path))
    assert file_counts["part=small"] == 1 and file_counts["part=large"] > 2
    assert_same_rows(stored_df, df)


def test_merge_on_read_table_compacts_deltas_and_supports_time_travel(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "key string, n bigint", sum_by_key, fold_every=2
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.append(
            batch_id, spark.createDataFrame([("k", 10**batch_id)], ["key", "n"])
        )
    assert_same_rows(table.read_unmerged(), [("k", 1_111), ("k", 10_000)])
    assert_same_rows(table.read(before=3), [("k", 111)])
