"""Strongly connected components of multiple directed graphs of any size.

Edges that cannot lie on a cycle are trimmed. Graphs within the size limit are solved in memory,
many per task. Larger graphs are trimmed further, and every node is labelled with its minimum
ancestor and minimum descendant. Nodes in the same component share both labels. Where the two
labels are equal they identify a component; otherwise they partition the graph into independent
subgraphs, which are processed in the same way.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, to_json, xxhash64

from tallyhouse.operators.joins import salted_join, union_all
from tallyhouse.operators.python_rows import map_rows
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import broadcast_if_small, get_int_setting
from tallyhouse.sources.parquet import set_aside

MAX_EDGES_PER_TASK_SETTING = "spark.tallyhouse.maxEdgesPerTask"
DEFAULT_MAX_EDGES_PER_TASK = 100_000

# Label propagation is expensive, so run it only when trimming retains over this fraction of edges.
_TRIM_STALL_RATIO = 0.9


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a cycle with another node, with its ``component``.

    ``edges`` has the string columns ``graph``, ``src`` and ``dst``; graphs must not share nodes.
    A component is identified by one of its nodes. Cycles may have any length.
    """
    max_edges_per_task = get_int_setting(
        edges.sparkSession, MAX_EDGES_PER_TASK_SETTING, DEFAULT_MAX_EDGES_PER_TASK
    )
    edges = materialize(
        edges.select("graph", "src", "dst").filter("src <> dst").distinct()
    )
    edges = set_aside(_trim_edges(edges))
    component_dfs, previous_edge_count = [], math.inf
    while True:
        large_graphs = (
            edges.groupBy("graph").count().filter(col("count") > max_edges_per_task)
        )
        edge_count = large_graphs.agg(F.sum("count")).first()[0]
        if edge_count is None:
            return union_all([*component_dfs, _solve_in_tasks(edges)])
        large_graphs = broadcast_if_small(large_graphs)
        component_dfs.append(
            _solve_in_tasks(edges.join(large_graphs, "graph", "left_anti"))
        )
        edges = set_aside(_trim_edges(edges.join(large_graphs, "graph", "left_semi")))
        if edge_count > _TRIM_STALL_RATIO * previous_edge_count:
            components, edges = _split_by_labels(edges)
            component_dfs.append(components)
        previous_edge_count = edge_count


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose source has an incoming edge and whose destination has an outgoing edge."""
    nodes_with_incoming = edges.select(col("dst").alias("src")).distinct()
    nodes_with_outgoing = edges.select(col("src").alias("dst")).distinct()
    candidate_edges = salted_join(
        edges, nodes_with_incoming, ["src"], "left_semi", spread_by="dst"
    )
    return salted_join(
        candidate_edges,
        nodes_with_outgoing,
        ["dst"],
        "left_semi",
        spread_by="src",
        keys_like=edges,
    )


def _split_by_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the components found by label propagation and the edges of unresolved subgraphs."""
    reversed_edges = edges.select(col("dst").alias("src"), col("src").alias("dst"))
    labels = (
        _propagate_min_labels(edges)
        .toDF("node", "above")
        .join(_propagate_min_labels(reversed_edges).toDF("node", "below"), "node")
        .select("node", struct("above", "below"))
    )
    src_labelled_edges = salted_join(
        edges, labels.toDF("src", "labels"), ["src"], spread_by="dst"
    )
    dst_labels = labels.toDF("dst", "dst_labels")
    labelled_edges = salted_join(
        src_labelled_edges, dst_labels, ["dst"], spread_by="src", keys_like=edges
    )
    internal_edges = set_aside(
        labelled_edges.filter("labels = dst_labels").select("src", "dst", "labels")
    )
    is_component = col("labels.above") == col("labels.below")
    components = internal_edges.filter(is_component).select(
        col("src").alias("node"), col("labels.above").alias("component")
    )
    subgraphs = internal_edges.filter(~is_component).select(
        to_json("labels").alias("graph"), "src", "dst"
    )
    return components.distinct(), subgraphs


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Set each ``node``'s ``label`` to the minimum node, in hash order, that can reach it.

    A node receives labels from its predecessors and from its current label, also an ancestor.
    This pointer jumping, together with hash ordering, makes long chains converge in few iterations.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    labels = set_aside(nodes.withColumn("label", col("node")))
    while True:
        propagation_edges = union_all(
            [edges.select("src", "dst"), labels.toDF("dst", "src")]
        )
        candidates = salted_join(
            propagation_edges, labels.toDF("src", "label"), ["src"], spread_by="dst"
        ).select(col("dst").alias("node"), "label")
        min_label = F.min(struct(xxhash64("label"), "label"))["label"]
        updated_labels = set_aside(
            union_all([candidates, labels.withColumn("previous", col("label"))])
            .groupBy("node")
            .agg(min_label.alias("label"), F.max("previous").alias("previous"))
        )
        labels = updated_labels.select("node", "label")
        if updated_labels.filter("label <> previous").isEmpty():
            return labels


def _solve_in_tasks(edges: DataFrame) -> DataFrame:
    def solve_partition(
        rows: Iterator[tuple[str, str, str]],
    ) -> Iterator[tuple[str, str]]:
        for _, graph_rows in itertools.groupby(rows, key=lambda row: row[0]):
            for nodes in _find_strongly_connected_components(
                row[1:] for row in graph_rows
            ):
                yield from ((node, nodes[0]) for node in nodes)

    partitioned_edges = edges.repartition("graph").sortWithinPartitions(
        "graph", "src", "dst"
    )
    return map_rows(
        partitioned_edges.select("graph", "src", "dst"),
        solve_partition,
        "node string, component string",
    )


def _find_strongly_connected_components(
    edges: Iterable[tuple[str, str]],
) -> Iterator[list[str]]:
    """Yield the components with at least two nodes, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)

    assigned = set()
    for root in reversed(_dfs_postorder(successors)):
        if root in assigned:
            continue
        assigned.add(root)
        component = [root]
        for node in component:
            unassigned = set(predecessors[node]) - assigned
            assigned |= unassigned
            component.extend(unassigned)
        if len(component) > 1:
            yield component


def _dfs_postorder(successors: dict[str, list[str]]) -> list[str]:
    """Return the nodes in depth-first postorder."""
    postorder, visited = [], set()
    stack = [(None, iter(successors))]
    while stack:
        node, neighbours = stack[-1]
        child = next(
            (neighbour for neighbour in neighbours if neighbour not in visited), None
        )
        if child is None:
            postorder.append(node)
            stack.pop()
        else:
            visited.add(child)
            stack.append((child, iter(successors.get(child, ()))))
    return postorder[:-1]
