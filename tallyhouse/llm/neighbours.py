"""Approximate nearest neighbour search over balanced posting lists (SPANN, Chen et al., 2021).

Only the centroids and their graph are held in memory. Each vector is assigned to the posting list
of its nearest centroid, and boundary vectors are replicated to neighbouring lists. A query probes
the lists whose centroid distance is within a given ratio of the nearest centroid's. By default,
that ratio is calibrated as the smallest that reaches the target recall on a sample of the queries.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    dense_rank,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.batches import as_matrix, positions_in_runs
from tallyhouse.llm.centroids import CentroidGraph, paired_distances, squared_distances
from tallyhouse.llm.saved_models import load_parts, save_model
from tallyhouse.llm.tables import seeded_sample
from tallyhouse.operators.windows import first_per_group, top_per_group
from tallyhouse.plans.sizing import parallelism
from tallyhouse.sources.parquet import set_aside

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_VECTOR_COLUMNS = ["vec_id", "embedding"]
_BEAM_WIDTH = 16
_OVERSIZED_LIST_FACTOR = 3
_MIN_SAMPLES_PER_LIST = 8
_BATCH_ROWS = 256


def filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a non-zero vector whose components are all finite."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return embeddings_df.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding"
    )


@dataclass(frozen=True)
class VectorIndex:
    """A vector index whose ``entries`` table stores ``vec_id``, ``embedding`` and its ``lists``."""

    graph: CentroidGraph
    entries: DataFrame
    list_sizes: np.ndarray
    replicas: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        sample_size: int = 65_536,
        replicas: int = 3,
        boundary_ratio: float = 1.05,
        seed: int = 0,
    ) -> VectorIndex:
        """Index every valid row of ``embeddings_df(vec_id, embedding)``, ignoring other columns.

        Up to ``sqrt(row count)`` centroids are fitted on at most ``sample_size`` vectors. Each
        vector is assigned to up to ``replicas`` posting lists whose centroid distance is within
        ``boundary_ratio`` of the nearest. Shorter vectors are zero-padded.
        """
        vectors_df = filter_valid_vectors(embeddings_df)
        num_rows, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        vectors_df = _pad_vectors(vectors_df, dim or 1)
        sample_table = seeded_sample(vectors_df, "vec_id", sample_size, seed).toArrow()
        sample = as_matrix(sample_table["embedding"], dim or 1)
        sample = (
            np.unique(sample, axis=0).astype(np.float64)
            if num_rows
            else np.zeros((1, 1))
        )
        num_lists = max(
            min(math.isqrt(num_rows), len(sample) // _MIN_SAMPLES_PER_LIST), 1
        )
        graph = CentroidGraph.fit(sample, num_lists, seed)

        def select_replica_lists(points: np.ndarray) -> list[np.ndarray]:
            nodes, distances = graph.search(points, max(_BEAM_WIDTH, replicas))
            replica_counts = (
                distances[:, :replicas] <= boundary_ratio * distances[:, :1]
            ).sum(axis=1)
            return [list_ids[:count] for list_ids, count in zip(nodes, replica_counts)]

        entries_df = _assign_lists(vectors_df, graph, select_replica_lists)
        return cls(graph, entries_df, _list_sizes(entries_df, num_lists), replicas)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a self-contained copy of the index to the new directory ``path``."""
        list_metadata = {"list_sizes": self.list_sizes, "replicas": self.replicas}
        save_model(
            spark,
            path,
            {"graph": vars(self.graph), "lists": list_metadata},
            entries=self.entries,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        parts = load_parts(spark, path)
        entries_df = spark.read.parquet(f"{path}/entries")
        return cls(CentroidGraph(**parts["graph"]), entries_df, **parts["lists"])

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        ratio: float | None = None,
        block_rows: int = 2048,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the Euclidean distance as ``score``.
        ``queries_df`` must have the indexed table's columns and must not exceed its dimension.

        A query never matches its own id, ties go to the smaller id, and duplicate rows count once.
        Different vectors with the same id are separate candidates, but share one ranking as
        queries. Invalid queries and queries against an empty index return no rows. A posting list
        with more than ``block_rows`` entries or queries is split into blocks, all of which are
        searched.
        """
        index = self.without_surplus_copies(k)
        ratio = index.ratio_for_recall(queries_df, k) if ratio is None else ratio
        graph = self.graph
        list_sizes = index.list_sizes
        min_entries = (k + 1) * self.replicas

        def select_probe_lists(points: np.ndarray) -> list[np.ndarray]:
            return _select_lists_within_ratio(
                graph, list_sizes, points, ratio, min_entries
            )

        def search_block(queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _find_k_nearest(queries, entries, graph.centroids.shape[1], k)

        # List selection is expensive relative to input size, so set the partition count explicitly.
        repartitioned_df = (
            self._conformed(queries_df)
            .distinct()
            .repartition(parallelism(queries_df.sparkSession))
        )
        probes_df = _assign_lists(repartitioned_df, graph, select_probe_lists)
        probe_block_counts = -(-_list_sizes(probes_df, len(list_sizes)) // block_rows)
        block_counts = {
            "visit_block": probe_block_counts,
            "entry_block": -(-list_sizes // block_rows),
        }
        query_groups, entry_groups = (
            _replicate_to_block_grid(df, block_counts, hash_axis).groupBy(
                "list", *block_counts
            )
            for df, hash_axis in (
                (probes_df, "visit_block"),
                (index.entries, "entry_block"),
            )
        )
        return _rank_hits(
            query_groups.cogroup(entry_groups).applyInArrow(search_block, _HITS_SCHEMA),
            k,
        )

    def without_surplus_copies(self, k: int) -> VectorIndex:
        """Drop excess duplicate vectors to reduce list skew without changing the top ``k`` results.

        Identical vectors tie, and ties go to the smaller id, so only the first ``k + 1`` can ever
        be returned (the extra one replaces the query's own row). Only oversized lists are checked.
        """
        oversized_lists = np.flatnonzero(
            self.list_sizes > _OVERSIZED_LIST_FACTOR * self.list_sizes.mean()
        )
        if not len(oversized_lists):
            return self
        in_oversized_list = col("lists")[0].isin(oversized_lists.tolist())
        oversized_df = self.entries.filter(in_oversized_list).distinct()
        capped_df = set_aside(
            top_per_group(oversized_df, ["embedding"], ["vec_id"], k + 1)
        )
        entries_df = self.entries.filter(~in_oversized_list).unionByName(capped_df)
        list_sizes = _list_sizes(entries_df, len(self.list_sizes))
        return dataclasses.replace(self, entries=entries_df, list_sizes=list_sizes)

    def exact_search(self, queries: pa.Table, k: int = 10) -> DataFrame:
        """Return exact neighbours and their ``lists`` for a small query set, by brute force."""
        dim = self.graph.centroids.shape[1]

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(
                    queries, pa.table(batch), dim, k, "lists"
                ).to_batches()

        return _rank_hits(
            self.entries.mapInArrow(scan, f"{_HITS_SCHEMA}, lists array<long>"), k
        )

    def ratio_for_recall(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_size: int = 256,
    ) -> float:
        """Return the smallest ratio that reaches ``recall`` on up to ``sample_size`` queries."""
        deduplicated_df = first_per_group(
            self._conformed(queries_df), ["vec_id"], ["embedding"]
        )
        sample = seeded_sample(deduplicated_df, "vec_id", sample_size).toArrow()
        centroids = self.graph.centroids
        points = as_matrix(sample["embedding"], centroids.shape[1])
        ratios = {
            query_id: _distance_ratios(
                np.linalg.norm(centroids - point, axis=1)[None], self.graph
            )[0]
            for query_id, point in zip(sample["vec_id"].to_pylist(), points)
        }
        # Safe to collect: at most k rows per sampled query.
        ground_truth_df = (
            self.exact_search(sample, k).groupBy("query_id", "rank").agg(F.min("lists"))
        )
        required_ratios = [
            ratios[query_id][list_ids].min()
            for query_id, _, list_ids in ground_truth_df.collect()
        ]
        return float(np.quantile(required_ratios or [1.0], recall, method="higher")) * (
            1 + 1e-9
        )

    def _conformed(self, queries_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_vectors(queries_df).filter(
            lit(bool(self.list_sizes.any()))
        )
        return _pad_vectors(valid_df, self.graph.centroids.shape[1])


def _pad_vectors(vectors_df: DataFrame, dim: int) -> DataFrame:
    zero = lit(0).cast(vectors_df.schema["embedding"].dataType.elementType)
    padding = array_repeat(zero, dim - F.size("embedding"))
    return vectors_df.withColumn("embedding", concat("embedding", padding))


def _assign_lists(
    vectors_df: DataFrame,
    graph: CentroidGraph,
    select_lists: Callable[[np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Add a ``lists`` column computed by ``select_lists`` and materialize the result."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS):
                list_ids = select_lists(
                    as_matrix(chunk["embedding"], graph.centroids.shape[1])
                )
                yield chunk.append_column(
                    "lists", pa.array(list_ids, pa.list_(pa.int64()))
                )

    schema = vectors_df.withColumn("lists", lit(None).cast("array<long>")).schema
    return set_aside(vectors_df.mapInArrow(assign, schema))


def _list_sizes(assigned_df: DataFrame, num_lists: int) -> np.ndarray:
    sizes = np.zeros(num_lists, np.int64)
    for list_id, size in (
        assigned_df.select(explode("lists")).groupBy("col").count().collect()
    ):
        sizes[list_id] = size
    return sizes


def _distance_ratios(distances: np.ndarray, graph: CentroidGraph) -> np.ndarray:
    """Normalize distances by the distance to the nearest centroid.

    The denominator has a lower bound because it would be zero for a query exactly on a centroid.
    """
    return distances / np.maximum(
        distances.min(axis=1, keepdims=True), graph.radius / 2
    )


def _select_lists_within_ratio(
    graph: CentroidGraph,
    list_sizes: np.ndarray,
    points: np.ndarray,
    ratio: float,
    min_entries: int,
) -> list[np.ndarray]:
    """Select each point's lists within ``ratio``, adding more until they hold ``min_entries``.

    The beam is widened until it extends past the selected lists, so it does not cap their number.
    """
    selected = {}
    pending, beam_width = np.arange(len(points)), 2 * _BEAM_WIDTH
    while len(pending):
        nodes, distances = graph.search(points[pending], beam_width)
        is_required = list_sizes[nodes].cumsum(axis=1) - list_sizes[nodes] < min_entries
        is_selected = is_required | ~(_distance_ratios(distances, graph) > ratio)
        selected |= {
            row: list_ids[mask]
            for row, list_ids, mask in zip(pending, nodes, is_selected)
        }
        pending, beam_width = (
            pending[is_selected[:, -1] & (beam_width < len(list_sizes))],
            4 * beam_width,
        )
    return [selected[row] for row in range(len(points))]


def _replicate_to_block_grid(
    assigned_df: DataFrame, block_counts: dict[str, np.ndarray], hash_axis: str
) -> DataFrame:
    """Per list, hash each row to one block on ``hash_axis`` and replicate it on the other axis."""

    def block_id_expr(axis: str) -> Column:
        num_blocks = get(
            from_json(lit(str(block_counts[axis].tolist())), "array<int>"), "list"
        )
        if axis == hash_axis:
            return pmod(xxhash64(*_VECTOR_COLUMNS), num_blocks).cast("int")
        return explode(F.slice(sequence(lit(0), num_blocks), 1, num_blocks))

    list_id = explode(col("lists").cast("array<int>")).alias("list")
    postings_df = assigned_df.select(*_VECTOR_COLUMNS, list_id)
    return postings_df.select(
        "*", *(block_id_expr(axis).alias(axis) for axis in block_counts)
    )


def _find_k_nearest(
    queries: pa.Table, entries: pa.Table, dim: int, k: int, *extra_columns: str
) -> pa.Table:
    """Return each query's ``k`` nearest entries.

    Candidates are selected with a matrix product, then reranked by exact distance.
    """
    entries = _deduplicate_entries(entries, dim)
    ids = entries["vec_id"].to_numpy()
    vectors = as_matrix(entries["embedding"], dim).astype(np.float64)
    query_ids = queries["vec_id"].to_numpy()
    points = as_matrix(queries["embedding"], dim).astype(np.float64)

    approx_sq_dists = squared_distances(points, vectors)
    is_self_match = query_ids[:, None] == ids
    approx_sq_dists[is_self_match] = np.inf
    cutoffs = (
        np.partition(approx_sq_dists, k - 1)[:, k - 1]
        if len(ids) > k
        else np.full(len(points), np.inf)
    )
    cutoffs = cutoffs + 1e-9 * (np.abs(cutoffs) + np.square(points).sum(axis=1))
    rows, columns = np.nonzero(~(approx_sq_dists > cutoffs[:, None]) & ~is_self_match)
    scores = paired_distances(points, rows, vectors, columns)
    order = np.lexsort((columns, scores, rows))
    top_k = order[positions_in_runs(rows[order]) < k]
    hits = {
        "query_id": query_ids[rows[top_k]],
        "vec_id": ids[columns[top_k]],
        "score": scores[top_k],
    }
    return pa.table(
        hits | {name: entries[name].take(columns[top_k]) for name in extra_columns}
    )


def _deduplicate_entries(entries: pa.Table, dim: int) -> pa.Table:
    """Deduplicate entries on ``(vec_id, embedding)`` and sort them by id."""
    ids = entries["vec_id"].to_numpy()
    _, first_rows = np.unique(ids, return_index=True)
    if len(first_rows) < len(ids):
        # Adding zero normalizes -0.0 to 0.0 before the bitwise comparison.
        bits = (as_matrix(entries["embedding"], dim).astype(np.float64) + 0.0).view(
            np.int64
        )
        _, first_rows = np.unique(
            np.column_stack([ids, bits]), axis=0, return_index=True
        )
    return entries.take(first_rows)


def _rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate hits, keeping the top ``k`` per query.

    ``dense_rank`` gives duplicate hits from different lists the same rank, and Spark pushes the
    rank limit down before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = hits_df.select(
        "query_id", rank.alias("rank"), *hits_df.drop("query_id").columns
    )
    return ranked_df.filter(col("rank") <= k).distinct()
