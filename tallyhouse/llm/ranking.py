"""Exact top-k BM25 retrieval for batches of queries over the documents in a single task.

An upper bound on each document's score is first computed from quantized weights. Only candidates
whose bound reaches a known lower bound on the k-th best score are scored exactly. Documents with
identical text have the same score, so each distinct text is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import (
    as_blobs,
    lengths_to_offsets,
    ranges,
    run_offsets,
    written,
)
from tallyhouse.llm.lexical_index import K1, Shard, extract_impacts

# A posting packs two 16-bit integers: the text id and the quantized weight, rounded up.
MAX_DOCS, MAX_POSTINGS = 1 << 16, 18 << 20
_QUANTIZATION_SCALE = 32

# A hit is a 64-bit sort key: the float32 score followed by the bit-inverted document number.
_DOC_NUMBER_MASK = 2**32 - 1
_NO_MATCH_SCORE = 1e-30
# Within a batch, the key packs the query index, the 31-bit score and the inverted number's index.
_QUERY_SHIFT, _SCORE_MASK = 47, 2**31 - 1

# The longest posting lists are also stored as dense rows indexed by text, which are faster to sum.
_COMMON_SHARE, _COMMON_TERMS = 1 / 20, 512
_HITS_PER_BATCH = 1 << 20
_MATCHES_PER_BATCH = 1 << 18
_POSTINGS_PER_BATCH = 1 << 15
_QUERIES_PER_BATCH = 1 << 8
# Up to this many postings per requested hit, scoring them all is cheaper than pruning.
_SPARSE_POSTINGS_PER_HIT = 4
# Quantized weights are below 2,048, so the sum of this many fits in 16 bits.
_ROWS_PER_BATCH = 32


@dataclass(frozen=True)
class Queries:
    """Queries stored as slices of ``terms``, a flat array of indices into ``vocabulary``."""

    vocabulary: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    text_hashes: np.ndarray
    is_whole: np.ndarray


@dataclass(frozen=True)
class _CandidateMatches:
    """Pairs of query index (``asking``) and text id (``texts``) that remain after pruning.

    ``offsets`` delimits each pair's ``weights`` from the sparse posting lists. ``common`` holds
    the dense row indices of each query's remaining terms.
    """

    asking: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    common: list[list[int]]


class PostingLists:
    """The merged posting lists of ``shards``, whose term ids are below ``term_count``.

    Terms with id -1 are skipped. If given, ``doc_mask`` selects the document numbers to include.
    """

    def __init__(
        self,
        shards: Iterable[Shard],
        term_count: int,
        doc_mask: np.ndarray | None = None,
    ) -> None:
        # The extra last element absorbs writes for skipped terms (id -1).
        self._rarity = np.zeros(term_count + 1, np.float32)
        id_by_hash = {}
        doc_numbers = []
        text_ids = []
        merged = np.empty(MAX_POSTINGS, "<i8")
        count = 0
        for shard in shards:
            docs, num_seen = np.arange(len(shard.numbers)), len(id_by_hash)
            if doc_mask is not None:
                docs = docs[doc_mask[shard.numbers]]
            shard_text_ids = [
                id_by_hash.setdefault(h, len(id_by_hash))
                for h in shard.text_hashes[docs].tolist()
            ]
            unique_ids, first_indices = np.unique(
                np.array(shard_text_ids, np.int64), return_index=True
            )
            doc_to_text = np.full(len(shard.numbers), -1)
            doc_to_text[docs[first_indices]] = np.where(
                unique_ids < num_seen, -1, unique_ids
            )
            for postings in _pack_postings(shard, doc_to_text):
                merged = written(merged, count, postings)
                count = count + len(postings)
            self._rarity[shard.vocabulary] = shard.rarity
            doc_numbers.append(shard.numbers[docs])
            text_ids += shard_text_ids

        inverted = _DOC_NUMBER_MASK - np.concatenate(doc_numbers)
        order = np.argsort(inverted)
        self._texts = len(id_by_hash)
        self._inverted = inverted[order].astype(np.uint32)
        self._text_of = np.array(text_ids, np.uint16)[order]
        self._by_text = np.argsort(self._text_of, kind="stable").astype(np.uint16)
        self._copies = np.bincount(self._text_of)
        self._copy_ends = self._copies.cumsum()
        self._first_copy = self._by_text[self._copy_ends - 1]
        self._has_copies = (self._copies > 1)[self._text_of]
        self._text_hashes = np.array(list(id_by_hash), np.int64)
        self._list_postings(merged[:count])
        # No views of the array remain, so its second half can be freed in place.
        merged.resize(count // 2 + 1, refcheck=False)
        self._postings = merged.view("<u4")[:count]
        self._lists = as_blobs(self._starts, self._postings)
        self._spread_common_lists()

    def _list_postings(self, merged: np.ndarray) -> None:
        """Sort postings by term and compact them to 32 bits in the first half of ``merged``."""
        merged.sort()
        self._starts = merged.searchsorted(np.arange(len(self._rarity)) << 32)
        self._sizes = np.diff(self._starts).astype(np.int32)
        self._impacts = np.empty(len(merged), np.uint8)
        for start in range(0, len(merged), _POSTINGS_PER_BATCH):
            batch = slice(start, min(start + _POSTINGS_PER_BATCH, len(merged)))
            low_bits = merged[batch].astype(np.int32)
            self._impacts[batch] = low_bits >> 16
            weights = self._rarity.take(merged[batch] >> 32) * extract_impacts(
                low_bits >> 16
            )
            merged.view("<i4")[batch] = (
                _quantize_weights(weights) << 16 | low_bits & 0xFFFF
            )

    def _spread_common_lists(self) -> None:
        common_terms = np.flatnonzero(self._sizes > _COMMON_SHARE * self._texts)
        self._common = common_terms[
            np.argsort(self._sizes[common_terms])[-_COMMON_TERMS:]
        ]
        self._row_of = np.full(len(self._sizes), -1, np.int16)
        self._common_rarity = self._rarity[self._common]
        self._step_rows = np.zeros((len(self._common), self._texts), np.uint16)
        self._impact_rows = np.zeros(self._step_rows.shape, np.uint8)
        for row, term in enumerate(self._common):
            term_slice, self._row_of[term] = slice(*self._starts[term : term + 2]), row
            text_ids, quantized = (
                self._postings[term_slice].view("<u2").reshape(-1, 2).T
            )
            text_ids = text_ids.astype(np.intp)
            self._step_rows[row][text_ids] = quantized
            self._impact_rows[row][text_ids] = self._impacts[term_slice]

    def improve(self, top_hits: np.ndarray, queries: Queries, k: int) -> np.ndarray:
        """Merge local hits with ``top_hits`` and return the top ``k`` per query; 0 means no hit."""
        top_hits = np.pad(
            top_hits, ((0, 0), (0, min(len(self._inverted), k - top_hits.shape[1])))
        )
        min_scores = (top_hits.min(axis=1) >> 32).astype(np.int32).view(np.float32)
        thresholds = np.maximum(
            (min_scores * _QUANTIZATION_SCALE).astype(np.int64), ~queries.is_whole
        )
        query_text_ids = pd.Index(self._text_hashes).get_indexer(queries.text_hashes)
        order, posting_offsets = self._order_of(queries)
        term_starts = queries.offsets[order]
        lengths = np.diff(queries.offsets)[order]
        max_hits = min(k * min(k, self._copies.max()), len(self._inverted))
        batch_size = min(_HITS_PER_BATCH // max_hits, _QUERIES_PER_BATCH)
        start = 0

        while start < len(top_hits):
            max_end = (
                int(
                    posting_offsets.searchsorted(
                        posting_offsets[start] + _MATCHES_PER_BATCH, "right"
                    )
                )
                - 1
            )
            batch = slice(start, max(min(max_end, start + batch_size), start + 1))
            query_ids = order[batch]
            terms = queries.terms.take(ranges(term_starts[batch], lengths[batch]))
            matches = self._match(
                terms,
                lengths[batch],
                thresholds[query_ids],
                query_text_ids[query_ids],
                k,
            )
            query_ids = query_ids[: len(matches.common)]
            is_candidate = matches.texts != query_text_ids[query_ids].take(
                matches.asking
            )
            scores = self._scores(matches, is_candidate)
            if (include_unmatched := queries.is_whole[query_ids]).any():
                scores[
                    is_candidate & include_unmatched.take(matches.asking)
                ] += _NO_MATCH_SCORE
            hits = self._hits(matches, scores, top_hits.shape[1])
            if (previous_hits := top_hits[query_ids]).any():
                hits = highest(np.hstack([previous_hits, hits]), top_hits.shape[1])
            top_hits[query_ids], start = hits, start + len(query_ids)
        return top_hits

    def _order_of(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """Return query indices sorted by longest posting list, and their sparse posting offsets.

        Queries that share their longest list run consecutively, which improves CPU cache locality.
        """
        nonempty = np.flatnonzero(np.diff(queries.offsets))
        max_sizes, sparse_counts = np.zeros((2, len(queries.is_whole)), np.int64)
        sizes = self._sizes.take(queries.terms)
        term_starts = queries.offsets[nonempty]
        max_sizes[nonempty] = np.maximum.reduceat(sizes, term_starts)
        sizes *= self._row_of.take(queries.terms) < 0
        sparse_counts[nonempty] = np.add.reduceat(sizes, term_starts, dtype=np.int32)
        order = np.argsort(max_sizes)
        return order, lengths_to_offsets(sparse_counts[order])

    def _match(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        thresholds: np.ndarray,
        query_text_ids: np.ndarray,
        k: int,
    ) -> _CandidateMatches:
        """Find candidates for a batch of queries, stopping early once the match limit is reached.

        All queries reuse one buffer of upper bounds, so it stays in the CPU cache.
        """
        query_ids = np.arange(len(lengths)).repeat(lengths)
        terms = terms.astype(np.intp)
        idf, is_sparse = (
            self._rarity.take(terms),
            (rows := self._row_of.take(terms)) < 0,
        )
        max_bound = np.bincount(query_ids, _quantize_weights(idf * (K1 + 1)) + 1).max(
            initial=2**8
        )
        sparse_terms = terms[is_sparse]
        query_ids = query_ids[is_sparse]
        rows = rows[~is_sparse].tolist()
        starts = self._starts.take(sparse_terms)
        offsets = lengths_to_offsets(self._starts[1:].take(sparse_terms) - starts)
        postings = np.frombuffer(
            self._lists.take(sparse_terms).buffers()[2], "<u4", offsets[-1]
        )
        list_ends = query_ids.searchsorted(np.arange(len(lengths) + 1))
        ends = offsets[list_ends].tolist()
        row_ends = (lengths_to_offsets(lengths) - list_ends).tolist()

        num_groups = 8 * min(2 * k, -(-self._texts // 8))
        grid = np.zeros(
            (-(-self._texts // num_groups), num_groups),
            np.min_scalar_type(int(max_bound)),
        )
        upper_bounds = grid.ravel()[: self._texts]
        grid_bytes = grid.view(np.uint8)
        text_ids = postings.astype(np.uint16)
        quantized = postings.view("<u2")[1::2]
        quantized = quantized.astype(grid.dtype, copy=False)
        text_mask = np.zeros(grid.size, bool)
        posting_mask = np.ones(len(quantized) + 7, bool)
        dense_rows = []
        entries = []
        num_pairs = 0
        wide_dtype = np.promote_types(grid.dtype, np.uint32)
        query_params = zip(
            lengths.tolist(),
            thresholds.tolist(),
            query_text_ids.tolist(),
            pairwise(ends),
        )
        for query, (length, threshold, query_text_id, (start, end)) in enumerate(
            query_params
        ):
            dense_rows.append(query_rows := rows[row_ends[query] : row_ends[query + 1]])
            if query_rows:
                self._sum_rows(query_rows, upper_bounds)
            elif threshold == 1 and end - start <= _SPARSE_POSTINGS_PER_HIT * k:
                if query_text_id >= 0:
                    posting_mask[start:end] = text_ids[start:end] != query_text_id
                continue
            else:
                grid_bytes.fill(0)
            indices = text_ids[start:end].astype(np.intp)
            np.add.at(upper_bounds, indices, quantized[start:end])
            if query_text_id >= 0:
                upper_bounds[query_text_id] = 0
            if num_groups >= k:
                # The maxima belong to distinct texts, and rounding adds less than 1 per term.
                group_maxima = np.maximum.reduce(grid).astype(wide_dtype)
                group_maxima.partition(-k)
                threshold = max(threshold, group_maxima.item(-k) - length)
            # Very large distinct scores can round to the same float32 value.
            threshold -= threshold >> 22
            np.greater_equal(
                upper_bounds.take(indices), threshold, posting_mask[start:end]
            )
            # Without common terms, only texts in the posting lists can reach a positive threshold.
            if query_rows or not threshold:
                np.greater_equal(upper_bounds, threshold, text_mask[: self._texts])
                entries.append((_sparse_flatnonzero(text_mask) | query << 16) << 32)
                if (num_pairs := num_pairs + len(entries[-1])) >= _MATCHES_PER_BATCH:
                    break

        posting_mask[end : end + 7] = False
        selected = _sparse_flatnonzero(posting_mask[: (end + 7) // 8 * 8])
        list_ids = np.arange(len(sparse_terms)).repeat(
            np.diff(selected.searchsorted(offsets))
        )
        indices = selected + (starts - offsets[:-1]).take(list_ids)
        weights = idf[is_sparse].take(list_ids) * extract_impacts(
            self._impacts.take(indices)
        )
        pair_keys = (query_ids << 16).take(list_ids) | text_ids.take(selected)
        entries = np.concatenate([*entries, pair_keys << 32 | weights.view(np.uint32)])
        entries.sort()
        pair_offsets = run_offsets(pair_keys := entries >> 32)
        pair_keys = pair_keys.take(pair_offsets[:-1])
        weights = entries.astype(np.uint32).view(np.float32)
        return _CandidateMatches(
            pair_keys >> 16, pair_keys & 0xFFFF, pair_offsets, weights, dense_rows
        )

    def _sum_rows(self, rows: list[int], out: np.ndarray) -> None:
        """Write the sum of the quantized ``rows`` to ``out``, adding in their dtype for speed."""
        if out.dtype == self._step_rows.dtype:
            out[:] = self._step_rows[rows[0]]
            for row in rows[1:]:
                out += self._step_rows[row]
            return
        out[:], partial_sums = 0, np.empty_like(self._step_rows[0])
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            self._sum_rows(rows[start : start + _ROWS_PER_BATCH], partial_sums)
            out += partial_sums

    def _scores(
        self, matches: _CandidateMatches, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each pair where ``is_candidate`` is true, and 0 elsewhere."""
        sums = np.add.reduceat(matches.weights.astype(float), matches.offsets[:-1])
        ends = matches.asking.searchsorted(np.arange(len(matches.common) + 1)).tolist()
        for rows, (start, end) in zip(matches.common, pairwise(ends)):
            batch_size = _MATCHES_PER_BATCH // (end - start + 1)
            while rows:
                batch = np.array(rows[:batch_size])[:, None]
                rows = rows[batch_size:]
                impacts = self._impact_rows.take(
                    batch * self._texts + matches.texts[start:end]
                )
                weights = self._common_rarity.take(batch) * extract_impacts(impacts)
                sums[start:end] += weights.sum(axis=0, dtype=float)
        return sums.astype(np.float32) * is_candidate

    def _hits(
        self, matches: _CandidateMatches, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top ``k`` documents per query, expanding each top text to its duplicates."""
        sort_keys = (
            matches.asking << _QUERY_SHIFT
            | scores.view(np.int32).astype(np.int64) << 16
        )
        sort_keys |= self._first_copy.take(matches.texts)
        top_keys = _select_top_hits(sort_keys, len(matches.common), k)
        if len(
            duplicated := top_keys[
                self._has_copies.take(top_keys & 0xFFFF) & (top_keys >= 0)
            ]
        ):
            text_ids = self._text_of.take(duplicated & 0xFFFF)
            num_extra = np.minimum(self._copies[text_ids], k) - 1
            extra_docs = self._by_text[
                ranges(self._copy_ends[text_ids] - 1 - num_extra, num_extra)
            ]
            extra_keys = duplicated.repeat(num_extra) & ~0xFFFF | extra_docs
            top_keys = _select_top_hits(
                np.append(top_keys, extra_keys), len(top_keys), k
            )
        hits = (top_keys >> 16 & _SCORE_MASK) << 32
        return (hits | self._inverted.take(top_keys & 0xFFFF)) * (top_keys >= 0)


def highest(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values of each row, unsorted. Reorders ``hits`` in place."""
    if hits.shape[1] > k:
        hits.partition(-k)
    return hits[:, -k:]


def _pack_postings(shard: Shard, doc_to_text: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of 64-bit (term id, impact, text id) postings, skipping ids of -1."""
    offsets = lengths_to_offsets(shard.list_sizes)
    terms = shard.vocabulary.astype("<i8") << 32
    batch_starts = offsets.searchsorted(np.arange(0, offsets[-1], _POSTINGS_PER_BATCH))
    for start, end in pairwise([*batch_starts, len(terms)]):
        batch = slice(offsets[start], offsets[end])
        postings = terms[start:end].repeat(shard.list_sizes[start:end])
        postings |= doc_to_text.take(shard.holders[batch])
        postings.view(np.uint8)[2::8] = shard.impacts[batch]
        yield postings.compress(postings >= 0)


def _select_top_hits(sort_keys: np.ndarray, num_queries: int, k: int) -> np.ndarray:
    """Return the top ``k`` hits for each query in a batch; a negative value means no hit."""
    sort_keys = np.sort(np.append(sort_keys, -1 << _QUERY_SHIFT))
    offsets = sort_keys.searchsorted(np.arange(num_queries + 1) << _QUERY_SHIFT)[
        :, None
    ]
    indices = offsets[1:] - 1 - np.arange(k)
    return sort_keys.take(indices * (indices >= offsets[:-1]))


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights * _QUANTIZATION_SCALE).astype(np.int32)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``flatnonzero`` eight elements at a time, which is faster for sparse masks."""
    words = mask.ravel().view(np.uint64)
    word_indices = np.flatnonzero(words != 0)
    byte_indices = np.flatnonzero(words.take(word_indices).view(bool))
    return word_indices.take(byte_indices >> 3) << 3 | byte_indices & 7
