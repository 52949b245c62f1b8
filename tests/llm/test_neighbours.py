"""Tests for the vector index, using brute-force nearest neighbour search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.centroids import (
    CentroidGraph,
    build_balanced_clusters,
    squared_distances,
)
from tallyhouse.llm.jobs import nearest_neighbours
from tallyhouse.llm.neighbours import VectorIndex
from tests.llm.corpus import with_conflicting_columns, table
from tests.support import assert_same_rows, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        scores = sorted(
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


def compute_recall(results, vectors, query_ids):
    assert len(results) == 10 * len(query_ids)
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_exact_neighbours(vectors, query_ids)
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(0)
    return rng.normal(0, 5, (30, 8))[
        rng.integers(30, size=3000) ** 2 // 30
    ] + rng.random((3000, 8))


def test_clusters_are_balanced_and_graph_finds_nearest_centroid(clustered):
    sizes = [
        len(cluster)
        for cluster in build_balanced_clusters(clustered, 70, np.random.default_rng(0))
    ]
    assert len(sizes) == 70 and max(sizes) - min(sizes) <= 2
    graph = CentroidGraph.fit(clustered, 300, seed=0)
    nodes, _ = graph.search(clustered[:500], 16)
    nearest = squared_distances(clustered[:500], graph.centroids).argmin(axis=1)
    assert (nodes[:, 0] == nearest).mean() > 0.98


def test_calibrated_ratio_meets_recall_target_on_held_out_queries(spark, clustered):
    vectors = dict(enumerate(clustered.tolist()))
    embeddings = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = VectorIndex.build(embeddings, sample_size=1000)
    assert index.entries.count() == 3000 < index.list_sizes.sum() <= 9000
    ratio = index.ratio_for_recall(embeddings.filter("vec_id % 20 = 1"), 10)
    results = index.search(embeddings.filter("vec_id % 20 = 0"), ratio=ratio).collect()
    assert compute_recall(results, vectors, range(0, 3000, 20)) >= 0.9


def test_searches_all_duplicate_vectors_and_breaks_ties_by_lowest_id(spark, clustered):
    vectors = {n: [1.0] * 8 if n % 2 else clustered[n].tolist() for n in range(400)}
    embeddings = table(spark, vectors.items(), VECTORS_SCHEMA)
    queries = embeddings.filter("vec_id % 8 = 1")
    index = VectorIndex.build(embeddings)
    actual = index.search(queries, block_rows=8)
    assert_same_rows(actual, find_exact_neighbours(vectors, range(1, 400, 8)))
    assert index.entries.count() == 400
    assert index.without_surplus_copies(10).entries.count() == 200 + 11


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [3.0, 4.0], 2: [3.0, 0.0], 3: [-1e9, 1.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [(1, valid[1]), (1, valid[1]), (2, [3.0]), (3, valid[3]), (None, [1.0, 1.0])]
    embeddings = with_conflicting_columns(
        table(spark, [*rows, *enumerate(invalid, 4)], VECTORS_SCHEMA)
    )
    actual = VectorIndex.build(embeddings).search(embeddings)
    assert_same_rows(actual, find_exact_neighbours(valid, valid))


def test_distinct_vectors_with_same_id_are_all_candidates(spark, clustered):
    rows = [(0 if n % 3 == 0 else n, clustered[n].tolist()) for n in range(300)]
    query_rows = [rows[0], *rows[1:60:3]]
    expected = []
    for query_id, query_vector in query_rows:
        scores = sorted(
            (math.dist(query_vector, vector), i) for i, vector in rows if i != query_id
        )
        expected += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(scores[:10], 1)
        ]

    index = VectorIndex.build(table(spark, rows + rows[:50], VECTORS_SCHEMA))
    queries = table(spark, query_rows + 40 * query_rows[:1], VECTORS_SCHEMA)
    assert_same_rows(index.search(queries, ratio=math.inf, block_rows=16), expected)
    actual = {row[:3] for row in index.search(queries).collect()}
    assert len(actual & {row[:3] for row in expected}) >= 0.9 * len(expected)


def test_save_and_load_preserves_search_results(spark, clustered, tmp_path):
    embeddings = table(spark, enumerate(clustered[:300].tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 30 = 0")
    index.save(spark, str(tmp_path / "index"))
    loaded = VectorIndex.load(spark, str(tmp_path / "index"))
    assert_same_rows(
        loaded.search(queries, ratio=1.5), index.search(queries, ratio=1.5)
    )


def test_empty_index_returns_no_results(spark):
    queries = table(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA)
    assert VectorIndex.build(queries.limit(0)).search(queries).isEmpty()


def test_job_meets_recall_target_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    results = nearest_neighbours(spark, sample_dir).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )
