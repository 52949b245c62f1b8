"""Rebuild the state of a key-value store from its command log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir
from tallyhouse.keyvalue import boards, counters, hashes, lists, sets, strings
from tallyhouse.keyvalue.commands import filter_commands
from tallyhouse.sources.parquet import publish
from tallyhouse.sources.tables import load_table


@job
def replay_string_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the final value and TTL in seconds of each key used as a string or counter."""
    log = load_table(spark, data_dir, "command_log")
    path = f"{resolve_output_dir(spark, out_dir, 'string-keys')}/strings"
    live_strings = publish(strings.get_live_strings(log, as_of), path)
    keys = (
        filter_commands(log, "GET", "SET", *counters.COUNTER_COMMANDS)
        .select("cache_key")
        .distinct()
    )
    return strings.look_up_with_ttl(keys, live_strings, as_of)


@job
def conditional_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit locks by reporting the outcome and prior value of each conditional set or delete."""
    outcomes = strings.conditional_writes(load_table(spark, data_dir, "command_log"))
    return outcomes.select("seq", "cache_key", "condition", "value_before", "applied")


@job
def bounded_counter_outcomes(
    spark: SparkSession, data_dir: str, *, cap: int = counters.DEFAULT_CAP
) -> DataFrame:
    """Report whether each quota request was accepted, and the resulting counter value."""
    outcomes = counters.compute_quota_outcomes(
        load_table(spark, data_dir, "command_log"), cap
    )
    return outcomes.select("seq", "cache_key", "accepted", "value_after")


@job
def replay_hashes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the final hash field values, and expose them as maps in the ``hash_maps`` view."""
    fields = hashes.hash_fields(load_table(spark, data_dir, "command_log"))
    published = publish(
        fields, f"{resolve_output_dir(spark, out_dir, 'hashes')}/hash_fields"
    )
    hashes.collect_field_maps(published).createOrReplaceTempView("hash_maps")
    return published


@job
def set_algebra(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each logged intersection, union and difference against the final sets.

    Also writes the set members to a table that ``sets.with_membership`` can use for lookups.
    """
    log = load_table(spark, data_dir, "command_log")
    members = publish(
        sets.set_members(log),
        f"{resolve_output_dir(spark, out_dir, 'sets')}/set_members",
    )
    results = sets.evaluate_set_requests(log, members)
    return results.select("seq", "member", col("cmd").alias("operation"), "cache_key")


@job
def leaderboards(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each leaderboard member's final score, with ascending and descending ranks."""
    scores = boards.board_scores(load_table(spark, data_dir, "command_log")).drop(
        "score_text"
    )
    published = publish(
        scores, f"{resolve_output_dir(spark, out_dir, 'boards')}/board_scores"
    )
    return boards.with_leaderboard_ranks(published)


@job
def replay_lists(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the final elements of each list and queue, with their positions."""
    elements = lists.list_elements(load_table(spark, data_dir, "command_log"))
    return publish(
        elements, f"{resolve_output_dir(spark, out_dir, 'lists')}/list_elements"
    )
