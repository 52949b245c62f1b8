"""Connected components of a graph that is too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al. (2014). The number of iterations
grows only logarithmically with component size, even on long chains.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.parquet import set_aside

EDGE_SCHEMA = "node long, root long"

_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges(node, root)`` must have ``node > root`` in every row. Roots get no row of their own.
    Each iteration is checkpointed to the shared directory, so losing an executor recomputes only
    part of one iteration.
    """
    edges = set_aside(edges)
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        rewired_edges = salted_join(
            edges, min_neighbours, ["root"], "left", spread_by="node"
        ).select("node", coalesce("lowest", "root").alias("root"))
        # Also contract on the map side, so each task shuffles only one edge per node.
        contract_in_chunks = functools.partial(
            _contract_edges, at_once=_BATCHES_PER_CONTRACTION
        )
        edges_by_node = rewired_edges.mapInArrow(
            contract_in_chunks, EDGE_SCHEMA
        ).repartition("node")
        edges = set_aside(edges_by_node.mapInArrow(_contract_edges, EDGE_SCHEMA))
    return edges


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a spanning forest that links each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int | None = None
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, at_once)):
        edges = pa.Table.from_batches(chunk)
        yield build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every value in the ``node`` column appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.filter((col("side") == 0) & (col("uses") > 1)).isEmpty()
