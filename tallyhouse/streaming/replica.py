"""A table replica maintained from a change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.changes.log import (
    TRANSACTION_KEY,
    get_image_columns,
    filter_row_changes,
)
from tallyhouse.changes.replay import apply_changes, deciding_changes
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.batches import MergeOnReadTable, RangeIndexedTable
from tallyhouse.sources.parquet import publish


class Replica:
    """A copy of ``snapshot`` merged with the latest committed change for each row.

    Changes are buffered until their transaction's commit arrives. Deletes are kept as tombstones
    with their log position, so a late change cannot restore a deleted row. New changes are joined
    to commits, and new commits to pending changes, reading only batches with nearby transaction
    ids for the same origin. A change whose commit is lost is therefore written once and has no
    ongoing processing cost.
    """

    def __init__(
        self,
        path: str,
        snapshot: DataFrame,
        table_name: str,
        key: str,
        log_schema: StructType,
    ) -> None:
        spark = snapshot.sparkSession
        empty_log = spark.createDataFrame([], log_schema)
        self._table_name, self._key = table_name, key
        self._snapshot = publish(
            snapshot.select(key, *get_image_columns(empty_log)), f"{path}/snapshot"
        )
        self._commits, self._waiting = (
            RangeIndexedTable(
                spark, f"{path}/{name}", df.schema, "txn", within=["origin"]
            )
            for name, df in [
                ("commits", empty_log.select(*TRANSACTION_KEY)),
                ("waiting", self._own_changes(empty_log)),
            ]
        )
        self._applied = MergeOnReadTable(
            spark,
            f"{path}/applied",
            deciding_changes(empty_log).schema,
            deciding_changes,
        )

    def process(self, log: DataFrame, batch_id: int) -> None:
        txn_ranges = self._commits.spans_of(log)
        changes = self._own_changes(log)
        new_commits = self._commits.append(
            batch_id, log.filter(col("op") == "commit"), txn_ranges
        )
        new_changes = materialize(
            _with_commit_status(
                changes, self._commits.read_near(txn_ranges, before=batch_id + 1)
            )
        )
        buffered = _with_commit_status(
            self._waiting.read_near(txn_ranges, before=batch_id), new_commits
        )
        self._waiting.append(batch_id, new_changes.filter("NOT is_committed"))
        self._applied.append(
            batch_id, new_changes.unionByName(buffered).filter("is_committed")
        )

    def held_back(self) -> DataFrame:
        """Return the pending changes whose commit has not arrived."""
        buffered = _with_commit_status(self._waiting.read(), self._commits.read())
        return buffered.filter("NOT is_committed").drop("is_committed")

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch, with each row's ``last_seq``."""
        return apply_changes(self._snapshot, self._applied.read_unmerged(), self._key)

    def _own_changes(self, log: DataFrame) -> DataFrame:
        changes = filter_row_changes(log, self._table_name)
        return changes.select(*TRANSACTION_KEY, "row_id", "seq", "op", "new_row")


def _with_commit_status(changes: DataFrame, commits: DataFrame) -> DataFrame:
    committed = commits.distinct().withColumn("is_committed", lit(True))
    joined = salted_join(changes, committed, TRANSACTION_KEY, "left", spread_by="seq")
    return joined.fillna(False, ["is_committed"])
