"""Follower graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.jobs.activity.inputs import load_activities
from tallyhouse.jobs.common import job
from tallyhouse.operators.graphs import breadth_first_search, compute_degrees
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.tables import load_table


@job
def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follower, following and mutual follow counts for each user."""
    degrees = compute_degrees(_load_follows(spark, data_dir).toDF("src", "dst"))
    counts = degrees.toDF(
        "user_id", "follower_count", "following_count", "mutual_count"
    )
    users = load_table(spark, data_dir, "app_users").select("user_id")
    return users.join(counts, "user_id", "left").fillna(0)


@job
def follower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users reachable from the most-followed user via followers, with hop counts."""
    follower_edges = materialize(
        _load_follows(spark, data_dir).toDF("dst", "src").distinct()
    )
    out_degrees = follower_edges.groupBy(col("src").alias("node")).count()
    root = out_degrees.orderBy(desc("count"), "node").limit(1)
    return breadth_first_search(follower_edges, root).toDF("user_id", "depth", "via_id")


def _load_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    follows = load_activities(spark, data_dir, "follow").select(
        "user_id", "followed_id"
    )
    return follows.filter(col("user_id") != col("followed_id"))
