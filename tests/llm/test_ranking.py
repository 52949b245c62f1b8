"""Tests comparing pruned BM25 search with exhaustive scoring on synthetic posting lists."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.lexical_index import Shard, extract_impacts
from tallyhouse.llm.ranking import PostingLists, Queries


def corpus(n_docs, n_terms, n_texts, skew=1.0):
    """Generate a document-term impact matrix, the IDF of each term and each document's text id."""
    rng = np.random.default_rng(0)
    has_term = rng.random((n_texts, n_terms)) < 2 / np.arange(1, n_terms + 1) ** skew
    has_term[::17] = False
    text_ids = rng.permutation(n_docs) % n_texts
    impacts = (has_term * rng.integers(1, 64, has_term.shape)).astype(np.uint8)[
        text_ids
    ]
    idf = np.log((n_docs + 1) / (np.count_nonzero(impacts, axis=0) + 0.5)).astype(
        np.float32
    )
    return impacts, idf, text_ids


def build_shard(impacts, idf, text_ids, doc_numbers):
    terms, doc_indices = np.nonzero(impacts[doc_numbers].T)
    vocabulary, sizes = np.unique(terms, return_counts=True)
    postings = (
        sizes.astype(np.uint16),
        doc_indices.astype(np.uint16),
        impacts[doc_numbers][doc_indices, terms],
    )
    return Shard(
        doc_numbers, text_ids[doc_numbers], vocabulary, idf[vocabulary], *postings
    )


def search(impacts, idf, text_ids, is_full_query, depth, parts):
    """Return the top document numbers per query, searching ``parts`` partitions of two shards each.

    The first ``len(is_full_query)`` documents are used as the queries.
    """
    query_impacts = impacts[: len(is_full_query)]
    vocabulary = np.arange(len(idf))
    offsets = lengths_to_offsets(np.count_nonzero(query_impacts, axis=1))
    queries = Queries(
        vocabulary,
        np.nonzero(query_impacts)[1],
        offsets,
        text_ids[: len(query_impacts)],
        is_full_query,
    )
    top_hits = np.empty((len(query_impacts), 0), np.int64)
    for partition in np.array_split(np.arange(len(impacts))[::-1], parts):
        shards = [
            build_shard(impacts, idf, text_ids, doc_numbers)
            for doc_numbers in np.array_split(partition, 2)
        ]
        top_hits = PostingLists(shards, len(vocabulary)).improve(
            top_hits, queries, depth
        )
    return [
        (~hits[hits > 0]).astype(np.uint32).tolist()
        for hits in np.sort(top_hits)[:, ::-1]
    ]


@pytest.mark.parametrize("depth, parts", [(1, 1), (8, 1), (8, 5), (64, 40), (1000, 3)])
@pytest.mark.parametrize(
    "terms, texts, skew",
    [(300, 600, 1.0), (300, 20, 1.0), (2, 600, 1.0), (20_000, 300, 0.2)],
    ids=["distinct", "copies", "ties", "long"],
)
def test_pruned_search_matches_exhaustive_scoring(terms, texts, skew, depth, parts):
    impacts, idf, text_ids = corpus(600, terms, texts, skew)
    is_full_query = np.arange(40) % 3 == 0
    weights = (idf * extract_impacts(impacts)).T.copy()
    for seed, hits in enumerate(
        search(impacts, idf, text_ids, is_full_query, depth, parts)
    ):
        scores = weights[impacts[seed] > 0].sum(axis=0, dtype=float).astype(np.float32)
        scores[text_ids == text_ids[seed]] = -1
        ranked = np.argsort(-scores, kind="stable")
        assert (
            hits == ranked[(scores[ranked] > 0) | is_full_query[seed]][:depth].tolist()
        )


@pytest.mark.parametrize(
    "terms, texts", [(100, 300), (1, 6000)], ids=["copies", "ties"]
)
def test_excludes_used_documents_but_returns_their_unused_duplicates(terms, texts):
    impacts, idf, text_ids = corpus(6000, terms, texts)
    impacts, doc_numbers, seeds = (
        np.minimum(impacts, 2),
        np.arange(6000),
        np.arange(300),
    )
    is_unused = doc_numbers % 3 > 0
    is_full_query = seeds % 2 == 0
    query_terms = np.arange(0, terms, 2)
    shards = [
        build_shard(impacts, idf, text_ids, part) for part in np.split(doc_numbers, 3)
    ]
    postings = PostingLists(
        [shard.renumbered(query_terms) for shard in shards], len(query_terms), is_unused
    )
    has_term = impacts[seeds][:, query_terms] > 0
    weights = (idf * extract_impacts(impacts)).T[query_terms]
    terms_and_offsets = np.nonzero(has_term)[1], lengths_to_offsets(
        has_term.sum(axis=1)
    )
    queries = Queries(query_terms, *terms_and_offsets, text_ids[seeds], is_full_query)
    top_hits = postings.improve(np.empty((len(seeds), 0), np.int64), queries, 30)
    for seed, hits in enumerate(np.sort(top_hits)[:, ::-1]):
        scores = weights[has_term[seed]].sum(axis=0, dtype=float).astype(np.float32)
        scores[text_ids == text_ids[seed]] = -1
        ranked = np.argsort(-scores, kind="stable")
        expected = ranked[
            is_unused[ranked] & ((scores[ranked] > 0) | is_full_query[seed])
        ][:30]
        assert (~hits[hits > 0]).astype(np.uint32).tolist() == expected.tolist()


@pytest.mark.parametrize("parts", [1, 3])
def test_search_matches_exhaustive_scoring_on_sparse_postings(parts):
    rng = np.random.default_rng(0)
    text_ids = np.arange(600) % 500
    impacts = ((rng.random((500, 900)) < 0.004) * rng.integers(1, 64, (500, 900)))[
        text_ids
    ]
    impacts = impacts.astype(np.uint8)
    idf = np.full(900, 5, np.float32)
    weights = (idf * extract_impacts(impacts)).T
    for seed, hits in enumerate(
        search(impacts, idf, text_ids, np.zeros(200, bool), 8, parts)
    ):
        scores = weights[impacts[seed] > 0].sum(axis=0, dtype=float).astype(np.float32)
        scores[text_ids == text_ids[seed]] = 0
        ranked = np.argsort(-scores, kind="stable")
        assert hits == ranked[scores[ranked] > 0][:8].tolist()


@pytest.fixture
def scored(monkeypatch):
    """Record the number of fully scored query-document pairs in each query block."""
    counts, original_scores = [], PostingLists._scores

    def spy_scores(self, matches, is_candidate):
        counts.append(is_candidate.sum())
        return original_scores(self, matches, is_candidate)

    monkeypatch.setattr(PostingLists, "_scores", spy_scores)
    return counts


def test_pruning_skips_full_scoring_for_most_documents(scored):
    search(*corpus(10_000, 300, 10_000), np.zeros(100, bool), depth=8, parts=1)
    assert 0 < sum(scored) < 100 * 10_000 / 200


def test_duplicate_texts_are_scored_once(scored):
    search(*corpus(10_000, 300, 20), np.zeros(100, bool), depth=8, parts=1)
    assert 0 < sum(scored) <= 100 * 20


@pytest.mark.parametrize(
    "docs, terms, share", [(1000, 3000, 0.3), (10_000, 400, 1.0)], ids=["long", "ties"]
)
def test_full_document_queries_have_bounded_peak_memory(docs, terms, share):
    impacts = (np.random.default_rng(0).random((docs, terms)) < share).astype(np.uint8)
    doc_numbers = np.arange(docs)
    idf = np.ones(terms, np.float32)
    query_impacts = impacts[:20]
    postings = PostingLists(
        [build_shard(impacts, idf, doc_numbers, doc_numbers)], terms
    )
    terms_and_offsets = np.nonzero(query_impacts)[1], lengths_to_offsets(
        np.count_nonzero(query_impacts, axis=1)
    )
    queries = Queries(
        np.arange(terms), *terms_and_offsets, doc_numbers[:20], np.ones(20, bool)
    )
    tracemalloc.start()
    try:
        top_hits = postings.improve(np.empty((20, 0), np.int64), queries, 8)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (top_hits > 0).all() and peak < 32 << 20
