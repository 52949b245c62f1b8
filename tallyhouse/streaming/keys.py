"""Key-value state maintained from a command stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    nvl2,
    struct,
    substr,
    when,
)

from tallyhouse.keyvalue import lists, strings
from tallyhouse.operators.joins import salted_join, union_all
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group, top_per_group
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.batches import MergeOnReadTable, RangeIndexedTable

_KEY_COLUMNS = ["cache_key"]
# A key's state after applying commands up to ``through_seq``, as of batch ``batch_id``.
# ``first_seq`` is the sequence number of that batch's first command for the key.
_SNAPSHOT_SCHEMA = """
    cache_key string, value string, expires_at timestamp, through_seq bigint, first_seq bigint,
    batch_id bigint"""
_NEWEST_FIRST = (desc("batch_id"), desc("through_seq"))
_MIN_SEQ = -(2**63)
_PUSH_SCHEMA = "cache_key string, seq bigint, arg_no int, value string"


class StreamingKeyValueStore:
    """A store of string values, counters and locks with expiration times.

    Up to ``snapshots`` recent snapshots are retained per key. Processing resumes from the latest
    one not invalidated by a late command, and reads the journal only from that point. In-order
    commands resume from the current state without reading the journal. An extra snapshot is taken
    just before a late command, so persistently out-of-order data does not move the resume point
    further back.
    """

    def __init__(self, spark: SparkSession, path: str, snapshots: int = 16) -> None:
        self._journal = RangeIndexedTable(
            spark, f"{path}/journal", strings.OPERATION_SCHEMA, "seq"
        )
        self._snapshots = MergeOnReadTable(
            spark,
            f"{path}/snapshots",
            _SNAPSHOT_SCHEMA,
            lambda df: top_per_group(df, _KEY_COLUMNS, _NEWEST_FIRST, snapshots),
        )
        self._kept = snapshots

    def process(self, log: DataFrame, batch_id: int) -> None:
        operations = strings.parse_string_operations(log, *strings.WRITE_COMMANDS)
        new_ops = self._journal.append(batch_id, operations)
        resume_points = materialize(self._resume_points(new_ops, batch_id))
        seed_ops = strings.entries_to_operations(
            resume_points.dropna(subset=["through_seq"]), col("through_seq")
        )
        late_keys = resume_points.dropna(subset=["replay_from"])
        replay_ops = [seed_ops, new_ops]
        targets = [resume_points.withColumn("through_seq", col("last_seq"))]
        ops_before_late = []
        if not late_keys.isEmpty():
            history = self._history(late_keys, batch_id)
            replay_ops.append(history)
            prior_ops = history.filter(col("seq") < col("first_new_seq"))
            ops_before_late = [
                union_all(
                    [seed_ops.join(late_keys, _KEY_COLUMNS, "left_semi"), prior_ops]
                )
            ]
            targets.append(
                late_keys.withColumn("through_seq", col("first_new_seq") - 1)
            )

        # Compute both kinds of snapshot in one replay, using key prefixes to keep them separate.
        entries = strings.compute_final_entries(
            _union_with_key_prefix([union_all(replay_ops), *ops_before_late])
        )
        snapshots = (
            _union_with_key_prefix(targets)
            .drop("value", "expires_at")
            .join(entries, _KEY_COLUMNS, "left")
        )
        snapshot_columns = {
            "cache_key": substr("cache_key", lit(2)),
            "first_seq": col("first_new_seq"),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        self._snapshots.append(batch_id, snapshots.withColumns(snapshot_columns))

    def read(self, as_of: datetime) -> DataFrame:
        """Return ``value`` and ``expires_at`` for every key that is live at ``as_of``."""
        current = first_per_group(
            self._snapshots.read_unmerged(), _KEY_COLUMNS, _NEWEST_FIRST
        )
        return current.filter(strings.is_live(as_of)).select(
            "cache_key", "value", "expires_at"
        )

    def _resume_points(self, new_ops: DataFrame, batch_id: int) -> DataFrame:
        """Return ``first_new_seq``, ``last_seq`` and the resume snapshot for each key in a batch.

        ``replay_from`` is the journal position to replay from, or null if no replay is needed.
        """
        seq_ranges = new_ops.groupBy(_KEY_COLUMNS).agg(
            F.min("seq").alias("first_new_seq"), F.max("seq").alias("last_new_seq")
        )
        batch_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("batch_id")
        min_later_seq = F.min("first_seq").over(
            batch_window.rangeBetween(1, Window.unboundedFollowing)
        )
        through_seq = col("through_seq")
        first_seq = col("first_seq")
        since_seq = col("since")
        snapshot = struct(
            through_seq,
            least(since_seq, when(through_seq < first_seq, first_seq)).alias(
                "replay_from"
            ),
            "value",
            "expires_at",
        )
        is_valid_snapshot = through_seq < least(since_seq, "first_new_seq")
        full_replay_from = when(count("*") < self._kept, F.min(first_seq)).otherwise(
            _MIN_SEQ
        )
        snapshots = self._snapshots.read_unmerged(before=batch_id).join(
            seq_ranges, _KEY_COLUMNS, "left_semi"
        )
        return (
            seq_ranges.join(snapshots, _KEY_COLUMNS, "left")
            .withColumn("since", min_later_seq)
            .groupBy(*_KEY_COLUMNS, "first_new_seq")
            .agg(
                F.max(greatest(through_seq, "last_new_seq")).alias("last_seq"),
                F.max(when(is_valid_snapshot, snapshot)).alias("snapshot"),
                full_replay_from.alias("all_of_it"),
            )
            .select(
                *_KEY_COLUMNS, "first_new_seq", "last_seq", "all_of_it", "snapshot.*"
            )
            .withColumn("replay_from", nvl2(through_seq, "replay_from", "all_of_it"))
        )

    def _history(self, late_keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the commands from earlier batches that must be replayed for ``late_keys``."""
        endpoints = late_keys.select(
            explode(array("replay_from", "last_seq")).alias("seq")
        )
        journal = self._journal.read_near(
            self._journal.spans_of(endpoints), before=batch_id
        )
        bounds = late_keys.select(*_KEY_COLUMNS, "first_new_seq", "replay_from")
        matched_ops = salted_join(journal, bounds, _KEY_COLUMNS, spread_by="seq")
        return matched_ops.filter(col("seq") >= col("replay_from"))


def _union_with_key_prefix(dfs: list[DataFrame]) -> DataFrame:
    """Union ``dfs``, prefixing each key with the single-digit index of its DataFrame."""
    return union_all(
        df.withColumn("cache_key", concat(lit(str(index)), "cache_key"))
        for index, df in enumerate(dfs)
    )


class CappedLists:
    """The ``size`` most recently pushed values per key. State per key has the same bound."""

    def __init__(self, spark: SparkSession, path: str, size: int) -> None:
        self._size = size
        self._events = MergeOnReadTable(
            spark, path, _PUSH_SCHEMA, lambda events: lists.newest_events(events, size)
        )

    def process(self, log: DataFrame, batch_id: int) -> None:
        self._events.append(batch_id, lists.push_events(log))

    def read(self) -> DataFrame:
        return lists.capped_lists(self._events.read_unmerged(), self._size)
