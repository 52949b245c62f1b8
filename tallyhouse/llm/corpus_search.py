"""Search every shard of a stored BM25 index for the top unused neighbours of a batch of seeds.

The search is exact, so its cost scales with the number of seeds times the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    as_blobs,
    from_blobs,
    lengths_to_offsets,
    take_from_blobs,
)
from tallyhouse.llm.lexical_index import CorpusIndex, Shard
from tallyhouse.llm.ranking import (
    MAX_DOCS,
    MAX_POSTINGS,
    PostingLists,
    Queries,
    highest,
)

# Leave headroom for skew, so each task can merge all its documents' postings in one pass.
_DOCS_PER_TASK = MAX_DOCS * 5 // 6
_MAX_COALESCED_TASKS = 3
_HITS_PER_ROW = 1 << 14
_TERMS_PER_BATCH = 1 << 17


def best_neighbours(
    index: CorpusIndex,
    seeds: np.ndarray,
    is_whole: np.ndarray,
    is_unused: np.ndarray,
    depth: int,
) -> list[np.ndarray]:
    """Return the document numbers of each seed's top ``depth`` unused neighbours, best first.

    By default a seed uses its stored query from the index and matches other texts that contain
    any query term. Where ``is_whole`` is set, the query uses all the seed's terms, and matches are
    followed by non-matching documents and then by documents with the seed's own text. Ties are
    broken by the lower document number.
    """
    shards = _coalesce_small_tasks(index.shards, np.count_nonzero(is_unused))
    queries, seed_to_query = _build_seed_queries(index, seeds, is_whole)
    broadcast = shards.sparkSession.sparkContext.broadcast(
        (queries, np.packbits(is_unused))
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow's pool retains memory freed by this worker's earlier tasks; NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        task_queries, unused_bits = broadcast.value
        num_queries = len(task_queries.is_whole)
        queries_per_row = max(_HITS_PER_ROW // depth, 1)
        top_hits = np.empty((num_queries, 0), np.int64)
        unused_mask = np.unpackbits(unused_bits).view(bool)
        for shard_group in _iter_shard_groups(batches, unused_mask, task_queries):
            top_hits = PostingLists(
                shard_group, len(task_queries.vocabulary), unused_mask
            ).improve(top_hits, task_queries, depth)
        for first_query in range(
            0, num_queries if top_hits.size else 0, queries_per_row
        ):
            row_hits = top_hits[first_query : first_query + queries_per_row]
            row = {
                "first": [first_query],
                "count": [len(row_hits)],
                "hits": [row_hits.tobytes()],
            }
            yield pa.record_batch(row)

    def merge_hits(partial_results: pa.Table) -> pa.Table:
        first_query = partial_results["first"][0].as_py()
        num_queries = partial_results["count"][0].as_py()
        top_hits = np.empty((num_queries, 0), np.int64)
        for blob in partial_results["hits"]:
            partial_hits = np.frombuffer(blob.as_py(), np.int64).reshape(
                num_queries, -1
            )
            top_hits = highest(np.hstack([top_hits, partial_hits]), depth)
        top_hits = np.sort(top_hits)[:, ::-1]
        is_hit = top_hits > 0
        doc_numbers = as_blobs(
            lengths_to_offsets(is_hit.sum(axis=1)),
            (~top_hits[is_hit]).astype(np.uint32),
        )
        return pa.table(
            {"query": first_query + np.arange(num_queries), "numbers": doc_numbers}
        )

    hits = shards.mapInArrow(search_partition, "first long, count long, hits binary")
    merged = (
        hits.groupBy("first")
        .applyInArrow(merge_hits, "query long, numbers binary")
        .toArrow()
    )
    broadcast.destroy()
    neighbours = []
    for chunk in merged["numbers"].chunks:
        offsets, doc_numbers = from_blobs(chunk, np.uint32)
        neighbours += (
            doc_numbers[start:stop] for start, stop in pairwise(offsets.tolist())
        )
    return [
        neighbours[row] for row in np.argsort(merged["query"].to_numpy())[seed_to_query]
    ]


def _coalesce_small_tasks(shards: DataFrame, num_unused: int) -> DataFrame:
    """Coalesce partitions with few unused documents, since each task ranks hits for every query."""
    min_partitions = shards.rdd.getNumPartitions() / _MAX_COALESCED_TASKS
    return shards.coalesce(math.ceil(max(num_unused / _DOCS_PER_TASK, min_partitions)))


def _build_seed_queries(
    index: CorpusIndex, seeds: np.ndarray, is_whole: np.ndarray
) -> tuple[Queries, np.ndarray]:
    """Return the queries and each seed's query index. Seeds with identical text share a query."""
    offsets, terms, text_hashes, first_seed_indices, seed_to_query = (
        _deduplicate_queries(index, seeds, is_whole)
    )
    vocabulary = _sorted_unique(terms)
    # Overwrite term ids with vocabulary indices to save memory. Sorting speeds up the lookup.
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        batch = terms[start : start + _TERMS_PER_BATCH]
        order = batch.argsort()
        batch[order] = vocabulary.searchsorted(batch[order])
    term_indices = terms.view(np.int32)
    return (
        Queries(
            vocabulary, term_indices, offsets, text_hashes, is_whole[first_seed_indices]
        ),
        seed_to_query,
    )


def _deduplicate_queries(
    index: CorpusIndex, seeds: np.ndarray, is_whole: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate the seeds' queries by text hash and ``is_whole``.

    Return each query's offsets, term ids, text hash and first seed index, followed by each seed's
    query index.
    """
    query_table = index.queries_of(seeds).toArrow()
    row_indices = _find_row_indices(query_table, seeds)
    shard_ids = query_table["shard"].to_numpy()[row_indices]
    query_table = query_table.drop_columns("shard")
    if is_whole.any():
        full_docs = (
            index.only(shard_ids[is_whole])
            .documents(seeds[is_whole])
            .drop("weights")
            .toArrow()
        )
        row_indices[is_whole] = len(query_table) + _find_row_indices(
            full_docs, seeds[is_whole]
        )
        query_table = pa.concat_tables([query_table, full_docs])
    text_hashes = query_table["text_hash"].to_numpy()[row_indices]
    dedup_keys = is_whole * len(seeds) + np.unique(text_hashes, return_inverse=True)[1]
    _, first_seed_indices, seed_to_query = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    offsets, terms = take_from_blobs(
        query_table["terms"], row_indices[first_seed_indices], np.uint32
    )
    return (
        offsets,
        terms,
        text_hashes[first_seed_indices],
        first_seed_indices,
        seed_to_query,
    )


def _find_row_indices(docs: pa.Table, numbers: np.ndarray) -> np.ndarray:
    order = np.argsort(doc_numbers := docs["number"].to_numpy())
    return order[doc_numbers.searchsorted(numbers, sorter=order)]


def _sorted_unique(terms: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, since ``np.unique``'s hash table is ten times the result's size."""
    sorted_terms = np.sort(terms)
    return np.append(
        sorted_terms[:1], sorted_terms[1:][sorted_terms[1:] != sorted_terms[:-1]]
    )


def _iter_shard_groups(
    batches: Iterable[pa.RecordBatch], is_unused: np.ndarray, queries: Queries
) -> Iterator[Iterator[Shard]]:
    """Group the shards that have unused documents to amortize the fixed cost of each search.

    Shards are streamed, so a task does not keep them in memory alongside the merged posting lists.
    """

    def assign_groups() -> Iterator[tuple[int, Shard]]:
        group_id = group_docs = group_postings = 0
        for shard in Shard.read(batches):
            if not (is_candidate := is_unused[shard.numbers]).any():
                continue
            shard_docs = is_candidate.sum()
            shard_postings = np.count_nonzero(shard.is_held_by(is_candidate))
            if (
                group_docs + shard_docs > MAX_DOCS
                or group_postings + shard_postings > MAX_POSTINGS
            ):
                group_id = group_id + 1
                group_docs = 0
                group_postings = 0
            yield group_id, shard.renumbered(queries.vocabulary)
            group_docs = group_docs + shard_docs
            group_postings = group_postings + shard_postings

    return (
        map(itemgetter(1), shards)
        for _, shards in groupby(assign_groups(), itemgetter(0))
    )
