"""Set keys: membership, intersection, union and difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.keyvalue.commands import filter_commands, filter_after_last_delete
from tallyhouse.operators.joins import lookup_join, salted_join, tiled_join
from tallyhouse.plans.lineage import materialize

# Deduplication key: requests that match on these columns have the same result.
_REQUEST_KEY = ["cmd", "cache_key", "others"]


def set_members(log: DataFrame) -> DataFrame:
    """Return the final (``cache_key``, ``member``) rows of all sets."""
    added = filter_after_last_delete(log, "SADD").select(
        "cache_key", explode("args").alias("member")
    )
    return added.dropna().distinct()


def with_membership(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``is_member`` to requests with ``seq``, ``cache_key`` and ``member`` columns."""
    flagged_members = members.withColumn("is_member", lit(True))
    joined = salted_join(
        requests, flagged_members, ["cache_key", "member"], "left", spread_by="seq"
    )
    return joined.fillna(False, ["is_member"])


def evaluate_set_requests(log: DataFrame, members: DataFrame) -> DataFrame:
    """Evaluate each SINTER, SUNION and SDIFF against ``members``, one row per result ``member``.

    Duplicate requests are evaluated once. Candidates come from as few sets as possible, such as
    the smallest operand of an intersection, and are then looked up in the remaining sets.
    """
    requests = filter_commands(log, "SINTER", "SUNION", "SDIFF").select(
        "seq", "cmd", "cache_key", sort_array(array_distinct("args")).alias("others")
    )
    plans = materialize(
        _plan_set_requests(requests.select(_REQUEST_KEY).distinct(), members)
    )
    candidates = tiled_join(plans, members.toDF("source", "member"), ["source"])
    hashed_candidates = candidates.withColumn("_question", F.hash(*_REQUEST_KEY))
    probe_results = salted_join(
        hashed_candidates.withColumn("probe", explode_outer("probes")),
        members.toDF("probe", "member").withColumn("found", lit(True)),
        ["probe", "member"],
        "left",
        spread_by="_question",
    )
    results = (
        probe_results.groupBy(*_REQUEST_KEY, "member", "needed")
        .agg(count("found").alias("found"))
        .filter(col("found") == col("needed"))
        .select(*_REQUEST_KEY, "member")
    )
    return tiled_join(requests, materialize(results), _REQUEST_KEY).drop("others")


def _plan_set_requests(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Return a lookup plan for each request and ``source`` set of candidates.

    ``probes`` lists the sets to check, and ``needed`` is how many must contain a candidate.
    """
    cmd = col("cmd")
    first_operand = array("cache_key")
    operands = array_union(first_operand, "others")
    set_sizes = members.groupBy(col("cache_key").alias("operand")).count()
    smallest_operand = F.min(struct(coalesce("count", lit(0)), "operand"))["operand"]
    requests_with_smallest = (
        lookup_join(
            requests.withColumn("operand", explode(operands)), set_sizes, ["operand"]
        )
        .groupBy(_REQUEST_KEY)
        .agg(array(smallest_operand).alias("smallest"))
    )
    sources = (
        when(cmd == "SUNION", operands)
        .when(cmd == "SDIFF", first_operand)
        .otherwise(col("smallest"))
    )
    probes = when(cmd == "SDIFF", col("others")).otherwise(
        array_except(operands, sources)
    )
    return requests_with_smallest.select(
        *_REQUEST_KEY,
        explode(sources).alias("source"),
        probes.alias("probes"),
        when(cmd == "SDIFF", 0).otherwise(size(probes)).alias("needed"),
    )
