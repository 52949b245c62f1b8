"""Detect blocked sessions and deadlocks from snapshots of all the locks on a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    count,
    left,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from tallyhouse.operators.cycles import find_cyclic_components
from tallyhouse.operators.joins import salted_join, tiled_join
from tallyhouse.plans.lineage import materialize

SAMPLE_KEYS = ("host", "ts")
#: The columns that identify a locked resource, compared with null-safe equality.
RESOURCE_KEYS = (
    *SAMPLE_KEYS,
    "locktype",
    "relation_id",
    "page_no",
    "tuple_no",
    "transaction_id",
)


def find_blocked_pairs(locks: DataFrame) -> DataFrame:
    """Pair each waiting session with every other session holding or awaiting the same resource."""

    def session_cols(role: str) -> list[Column]:
        columns = {"pid": "pid", "db_user": "user", "sql_text": "query"}
        return [col(source).alias(f"{role}_{name}") for source, name in columns.items()]

    contended = materialize(_filter_to_contended_resources(locks).distinct())
    blocked = contended.filter(~col("is_granted")).select(
        *RESOURCE_KEYS, *session_cols("blocked")
    )
    blocking = contended.select(
        *RESOURCE_KEYS,
        *session_cols("blocking"),
        col("is_granted").alias("blocking_granted"),
    )
    return (
        tiled_join(blocked, blocking, RESOURCE_KEYS)
        .filter(col("blocked_pid") != col("blocking_pid"))
        .drop("relation_id", "page_no", "tuple_no", "transaction_id")
        .distinct()
    )


def find_deadlocks(locks: DataFrame) -> DataFrame:
    """Return the sessions in a wait cycle, with each deadlock's lowest pid and session count.

    Edges run from a waiter to its resource and from the resource to its holders. This needs one
    edge per lock, whereas linking sessions directly would need one per waiter-holder pair.
    """
    locks = materialize(
        _filter_to_contended_resources(
            locks.select(*RESOURCE_KEYS, "pid", "is_granted")
        )
    )
    session = _hash_columns(*SAMPLE_KEYS, "pid")
    resource = _hash_columns(*RESOURCE_KEYS)
    is_granted = col("is_granted")
    edges = locks.select(
        _hash_columns(*SAMPLE_KEYS).alias("graph"),
        when(is_granted, resource).otherwise(session).alias("src"),
        when(is_granted, session).otherwise(resource).alias("dst"),
    )
    waiters = (
        locks.filter(~is_granted)
        .select(*SAMPLE_KEYS, "pid", session.alias("node"))
        .distinct()
    )
    members = materialize(find_cyclic_components(edges).join(waiters, "node"))
    components = members.groupBy("component").agg(
        F.min("pid").alias("deadlock_pid"),
        count("*").cast("int").alias("session_count"),
    )
    deadlocks = components.filter(col("session_count") > 1)
    return salted_join(members, deadlocks, ["component"], spread_by="pid").select(
        *SAMPLE_KEYS, "pid", "deadlock_pid", "session_count"
    )


def _hash_columns(*columns: str) -> Column:
    """Hash ``columns`` into a compact surrogate key, long enough to make collisions negligible."""
    values = (
        unix_micros(name).alias(name) if name == "ts" else name for name in columns
    )
    return base64(unhex(left(sha2(to_json(struct(*values)), 256), lit(36))))


def _filter_to_contended_resources(locks: DataFrame) -> DataFrame:
    """Keep the locks on resources that have a waiter. A struct key makes the join null-safe."""
    keyed = locks.withColumn("_resource", struct(*RESOURCE_KEYS))
    contended_keys = keyed.filter(~col("is_granted")).select("_resource").distinct()
    contended = salted_join(
        keyed, contended_keys, ["_resource"], "left_semi", spread_by="pid"
    )
    return contended.drop("_resource")
