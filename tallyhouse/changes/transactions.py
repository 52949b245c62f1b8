"""Analyze transaction sets per origin: contiguous runs, missing ranges and replication lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_add,
    when,
    zip_with,
)

from tallyhouse.changes.log import TRANSACTION_KEY
from tallyhouse.functions.dates import SECOND_US, micros_between
from tallyhouse.operators.ordered_joins import asof_join, overlap_join
from tallyhouse.operators.windows import lead, running_min, with_windows
from tallyhouse.plans.lineage import materialize, with_columns_evaluated_once

_EXECUTED_SET_ENTRY_PATTERN = r"\A[^:]++(?::[0-9]++(?:-[0-9]++)?+)++\z"
_MAX_TXN_NUMBER = 2**63 - 1


def find_runs_and_gaps(transactions: DataFrame) -> DataFrame:
    """Find the ranges of present and missing ``txn`` numbers per ``origin`` (gaps and islands).

    Returns ``first_txn`` and ``last_txn``, both inclusive, and the ``kind``: ``run`` or ``gap``.
    Each transaction emits +1 at ``txn`` and -1 at ``txn + 1``. These cancel out within a run, so
    only the few run boundaries need to be sorted.
    """

    def build_boundary(txn: Column, delta: int) -> Column:
        return struct(txn.alias("first_txn"), lit(delta).alias("change"))

    boundary_deltas = array(
        build_boundary(col("txn"), 1), build_boundary(try_add("txn", lit(1)), -1)
    )
    boundaries = (
        transactions.select(*TRANSACTION_KEY)
        .distinct()
        .select("origin", inline(boundary_deltas))
        .groupBy("origin", "first_txn")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    is_run = col("change") > 0
    return (
        with_windows(
            materialize(boundaries), ["origin"], ["first_txn"], end=lead("first_txn")
        )
        .filter(is_run | col("end").isNotNull())
        .select(
            "origin",
            "first_txn",
            _to_inclusive_end(col("end")).alias("last_txn"),
            when(is_run, "run").otherwise("gap").alias("kind"),
        )
    )


def span_length() -> Column:
    """Return the length of the inclusive range from ``first_txn`` to ``last_txn``."""
    return col("last_txn") - col("first_txn") + 1


def parse_executed_ranges(samples: DataFrame) -> DataFrame:
    """Parse and explode ``executed_set`` into one row per ``origin`` with its sorted ``ranges``.

    The format is ``src-a:1-40:43,src-b:1-7``. Malformed entries are ignored, and entries for the
    same origin are combined. Each range is a struct of ``first`` and ``last``, both inclusive.
    """

    def parse_range(text: Column) -> Column:
        first, last = (
            substring_index(text, "-", index).try_cast("bigint") for index in (1, -1)
        )
        return struct(first.alias("first"), last.alias("last"))

    def parse_entry(text: Column) -> Column:
        parts = split(text, ":")
        ranges = transform(F.slice(parts, 2, size(parts)), parse_range)
        return struct(parts[0].alias("origin"), ranges.alias("ranges"))

    raw_entries = F.filter(
        split("executed_set", ","), lambda text: text.rlike(_EXECUTED_SET_ENTRY_PATTERN)
    )
    entries = F.filter(
        transform(raw_entries, parse_entry),
        lambda entry: forall(
            entry["ranges"], lambda span: span["first"] <= span["last"]
        ),
    )
    origin_entries = F.filter("entries", lambda entry: entry["origin"] == col("origin"))
    return (
        with_columns_evaluated_once(
            samples.filter(col("executed_set").isNotNull()), entries=entries
        )
        .withColumn("origin", explode(array_distinct("entries.origin")))
        .withColumn("ranges", sort_array(flatten(origin_entries["ranges"])))
        .drop("executed_set", "entries")
    )


def missing_ranges(replicas: DataFrame, committed_txns: DataFrame) -> DataFrame:
    """Return the runs of ``committed_txns`` missing from ``ranges`` per (``host``, ``origin``)."""
    gaps = replicas.select("host", "origin", inline(_complement_ranges(col("ranges"))))
    runs = (
        find_runs_and_gaps(committed_txns)
        .filter(col("kind") == "run")
        .select(
            "origin",
            col("first_txn").alias("lo"),
            _to_exclusive_end("last_txn").alias("hi"),
        )
    )
    return overlap_join(gaps, runs, ["origin"]).select(
        "left.host",
        "origin",
        col("lo").alias("first_txn"),
        _to_inclusive_end(col("hi")).alias("last_txn"),
    )


def compute_replica_lag(samples: DataFrame, committed_txns: DataFrame) -> DataFrame:
    """Compute replication lag from the ``ranges`` of each (``host``, ``ts``, ``origin``) sample.

    ``source_txn`` is the highest transaction number committed by the sample time, and
    ``seconds_behind`` is the age of the oldest commit above the highest applied number.
    """
    commits = materialize(committed_txns.select("origin", "txn", "committed_at"))
    applied_txn = array_max("ranges.last").alias("applied_txn")
    with_source_txn = asof_join(
        materialize(samples.select("host", "ts", "origin", applied_txn)),
        commits.toDF("origin", "source_txn", "ts"),
        ["origin"],
        "ts",
        "source_txn",
    )
    with_oldest_unapplied = asof_join(
        materialize(with_source_txn),
        commits.toDF("origin", "applied_txn", "oldest_unapplied"),
        ["origin"],
        "applied_txn",
        "oldest_unapplied",
        pick=running_min,
        forward=True,
        inclusive=False,
    )
    lag_us = greatest(micros_between("oldest_unapplied", "ts"), lit(0))
    return with_oldest_unapplied.select(
        *with_source_txn.columns,
        greatest(col("source_txn") - col("applied_txn"), lit(0)).alias("txns_behind"),
        (lag_us / SECOND_US).alias("seconds_behind"),
    )


def _to_exclusive_end(inclusive_end: Column | str) -> Column:
    """Convert an inclusive upper bound to an exclusive one; null means unbounded."""
    return try_add(inclusive_end, lit(1))


def _to_inclusive_end(exclusive_end: Column) -> Column:
    return coalesce(exclusive_end - 1, lit(_MAX_TXN_NUMBER))


def _complement_ranges(ranges: Column) -> Column:
    """Return the half-open (``lo``, ``hi``) gaps outside sorted ``ranges``; some may be empty.

    A number is uncovered when every range starting at or before it has also ended before it. The
    n-th lowest end can therefore be paired with the (n+1)-th lowest start, even if ranges overlap.
    """

    def build_gap(previous_end: Column, next_start: Column) -> Column:
        bounds = struct(
            _to_exclusive_end(previous_end).alias("lo"), next_start.alias("hi")
        )
        return when(~previous_end.eqNullSafe(_MAX_TXN_NUMBER), bounds)

    unbounded = array(lit(None).cast("bigint"))
    ends = concat(unbounded, sort_array(ranges["last"]))
    return array_compact(zip_with(ends, concat(ranges["first"], unbounded), build_gap))
