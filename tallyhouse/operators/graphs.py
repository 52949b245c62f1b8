"""Degrees and reachability in a directed graph given as a (``src``, ``dst``) edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tallyhouse.operators.joins import salted_join, union_all
from tallyhouse.plans.lineage import materialize

_MAX_BROADCAST_NODES = 500_000
_LEVELS_PER_PRUNING = 4
_MAX_RESULT_PARTS = 32


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Count the distinct ``incoming``, ``outgoing`` and ``mutual`` neighbours of each ``node``.

    Duplicate edges count once and self-loops are ignored.
    """
    src, dst = col("src"), col("dst")
    node_pairs = (
        edges.filter(src != dst)
        .groupBy(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .agg(bool_or(src < dst).alias("upward"), bool_or(src > dst).alias("downward"))
    )

    def build_endpoint(node: str, outgoing: str, incoming: str) -> Column:
        return struct(
            col(node).alias("node"),
            col(outgoing).alias("out"),
            col(incoming).alias("in"),
        )

    endpoints = array(
        build_endpoint("low", "upward", "downward"),
        build_endpoint("high", "downward", "upward"),
    )
    return (
        node_pairs.select(inline(endpoints))
        .groupBy("node")
        .agg(
            count_if("in").alias("incoming"),
            count_if("out").alias("outgoing"),
            count_if(col("in") & col("out")).alias("mutual"),
        )
    )


def breadth_first_search(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``roots``, with its minimum ``depth``.

    ``via`` is the node's smallest predecessor in the previous level. There is no depth limit.
    Edges into visited nodes are pruned every few levels, so later levels scan less data.
    """
    null_node = lit(None).cast(roots.schema["node"].dataType)
    frontier = materialize(
        roots.select("node", lit(0).alias("depth"), null_node.alias("via"))
    )
    finished_levels: list[DataFrame] = []
    recent_levels = [frontier]
    while frontier_size := frontier.count():
        if len(recent_levels) > _LEVELS_PER_PRUNING:
            visited = union_all(recent_levels).select(col("node").alias("dst"))
            edges = materialize(
                salted_join(edges, visited, ["dst"], "left_anti", spread_by="src")
            )
            finished_levels = finished_levels + recent_levels
            recent_levels = []
        if len(finished_levels) > _MAX_RESULT_PARTS:
            finished_levels = [
                materialize(union_all(finished_levels).hint("rebalance"))
            ]
        sources = frontier.select(
            col("node").alias("src"), (col("depth") + 1).alias("depth")
        )
        if frontier_size <= _MAX_BROADCAST_NODES:
            frontier_edges = edges.join(broadcast(sources), "src")
        else:
            frontier_edges = salted_join(edges, sources, ["src"], spread_by="dst")
        frontier = materialize(_find_unvisited_nodes(frontier_edges, recent_levels))
        recent_levels.append(frontier)
    return union_all(finished_levels + recent_levels)


def _find_unvisited_nodes(
    frontier_edges: DataFrame, visited_levels: list[DataFrame]
) -> DataFrame:
    """Find the destination nodes that are not in ``visited_levels``, using a single aggregation."""
    candidates = frontier_edges.select(
        col("dst").alias("node"), "depth", col("src").alias("via")
    )
    return (
        union_all([candidates, *(level.select("node") for level in visited_levels)])
        .groupBy("node")
        .agg(
            F.min("depth").alias("depth"),
            F.min("via").alias("via"),
            bool_and(col("depth").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
