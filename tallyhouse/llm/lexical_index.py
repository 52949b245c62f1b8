"""A sharded BM25 inverted index for similar-document search.

Document frequencies and average length are computed over the whole corpus, so a document's score
does not depend on its shard. Each shard stores its posting lists with precomputed inverse document
frequencies (IDF) and per-document queries, so searches do not need to recompute them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import (
    as_blobs,
    as_lists,
    from_blobs,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    run_offsets,
    split_text_batches,
)
from tallyhouse.llm.words import DROP_PUNCTUATION, Words
from tallyhouse.plans.lineage import fresh_folder
from tallyhouse.sources.parquet import publish

K1, B = 1.2, 0.75

# A posting packs two values into 32 bits: the term's index in the shard vocabulary, and the BM25
# term-frequency factor quantized to 63 levels (its impact).
_TERM_BITS, _IMPACT_BITS = 26, 6
_MAX_IMPACT = 2**_IMPACT_BITS - 1

_SHARD_DOCS = 1 << 15
_SHARDS_PER_TASK = 16
_HASH_BATCH_BYTES = 1 << 18
_POSTINGS_PER_BATCH = 1 << 15
_TERMS_PER_RANGE = 1 << 18

# Each array of a stored shard is serialized to its own binary column.
_POSTING_LIST_DTYPES = {
    "numbers": np.int64,
    "text_hashes": np.int64,
    "vocabulary": np.uint32,
    "rarity": np.float32,
    "list_sizes": np.uint16,
    "holders": np.uint16,
    "impacts": np.uint8,
}
_QUERY_DTYPES = {
    "numbers": np.int64,
    "text_hashes": np.int64,
    "query_offsets": np.int64,
    "query_terms": np.uint32,
}
_TERM_COUNT_COLUMNS = ("words", "vocabulary", "list_sizes", "holders", "counts")
_SHARD_STATS_COLUMNS = ("docs", "all_words", "terms", "top_count")
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TermCounts:
    """Frequencies of the lowercased terms in a batch of documents, stored as posting lists.

    ``vocabulary`` holds the sorted 64-bit term hashes and ``list_sizes`` the length of each term's
    posting list. For each posting, ``holders`` has the document index and ``counts`` the term
    frequency. ``words`` holds the word count of each document.
    """

    vocabulary: np.ndarray
    list_sizes: np.ndarray
    holders: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        hashes = [np.empty(0, np.uint64)]
        batch_lengths = [np.empty(0, np.int64)]
        for batch in split_text_batches(
            [pa.record_batch({"text": texts})], _HASH_BATCH_BYTES
        ):
            tokens = Words.of(batch["text"], DROP_PUNCTUATION, lower=True)
            hashes.append(tokens.hashes())
            batch_lengths.append(np.diff(tokens.offsets))
        hashes = np.concatenate(hashes).view(np.int64)
        doc_lengths = np.concatenate(batch_lengths)
        hashes, order = _sort_hashes(hashes)
        texts = np.arange(len(doc_lengths), dtype=np.min_scalar_type(len(doc_lengths)))
        doc_indices = texts.repeat(doc_lengths).take(order)
        is_list_start, is_run_start = np.ones((2, len(hashes) + 1), bool)
        is_list_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[1:-1] = is_list_start[1:-1] | (doc_indices[1:] != doc_indices[:-1])
        run_bounds = np.flatnonzero(is_run_start)
        list_bounds = np.flatnonzero(is_list_start.take(run_bounds))
        vocabulary = hashes.take(run_bounds.take(list_bounds[:-1]))
        return cls(
            vocabulary,
            np.diff(list_bounds),
            doc_indices.take(run_bounds[:-1]),
            np.diff(run_bounds),
            doc_lengths,
        )

    @property
    def offsets(self) -> np.ndarray:
        """The offsets that delimit each document in ``terms``."""
        return _group_postings_by_document(self.holders, len(self.words))[0]

    @property
    def terms(self) -> np.ndarray:
        """The vocabulary indices of each document's terms, ascending within a document."""
        _, order = _group_postings_by_document(self.holders, len(self.words))
        return np.arange(len(self.vocabulary)).repeat(self.list_sizes)[order]


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``hashes`` and the indices that stably sort them.

    Sorting the high bits packed with the original indices is several times faster than
    ``argsort``, which is needed only when two different hashes share all of those high bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    return sorted_hashes, order


@dataclass(frozen=True)
class ExtraShardColumns:
    """Additional shard ``columns`` as DDL strings; ``cells`` computes them from a shard's texts."""

    columns: list[str]
    cells: Callable[[pa.Array], dict[str, pa.Array]]


def count_terms(
    texts_df: DataFrame,
    shard_bytes: int = 4 << 20,
    extras: ExtraShardColumns | None = None,
) -> DataFrame:
    """Return one row of inverted term counts per ``shard`` of about ``shard_bytes`` of ``text``.

    Each ``vocabulary`` term has a posting list of shard-local document indices (``holders``) and
    term frequencies (``counts``). Other columns of ``texts_df`` must be longs, and become arrays
    indexed by document. Sharding depends on row order, so materialize the result before relying on
    a document's index.
    """
    key_columns = [name for name in texts_df.columns if name != "text"]

    def count_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        row = extras.cells(batch["text"]) if extras else {}
        term_counts = TermCounts.of(batch["text"])
        row |= {
            name: as_lists(np.array([0, len(batch)]), batch[name])
            for name in key_columns
        }
        row |= _serialize_arrays(
            words=term_counts.words,
            vocabulary=term_counts.vocabulary,
            list_sizes=term_counts.list_sizes.astype(np.uint16),
            holders=term_counts.holders.astype(np.uint16, copy=False),
            counts=term_counts.counts.astype(
                np.min_scalar_type(term_counts.counts.max(initial=0))
            ),
        )
        stats = (
            len(batch),
            term_counts.words.sum(),
            len(term_counts.vocabulary),
            term_counts.counts.max(initial=0),
        )
        return pa.record_batch(
            row | {name: [value] for name, value in zip(_SHARD_STATS_COLUMNS, stats)}
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(n, _SHARD_DOCS)
            for b in batches
            for n in range(0, len(b), _SHARD_DOCS)
        )
        return map(count_shard, split_text_batches(chunks, shard_bytes))

    columns = [
        *(extras.columns if extras else []),
        *(f"{name} array<long>" for name in key_columns),
        *(f"{name} binary" for name in _TERM_COUNT_COLUMNS),
        *(f"{name} long" for name in _SHARD_STATS_COLUMNS),
    ]
    term_counts_df = texts_df.mapInArrow(count_partition, ", ".join(columns))
    return term_counts_df.withColumn("shard", monotonically_increasing_id())


def store_shards(shards_df: DataFrame) -> DataFrame:
    """Write one file per shard and read them back, coalesced to several shards per task."""
    spark = shards_df.sparkSession
    stored_df = publish(
        shards_df, fresh_folder(spark, "intermediate"), **_SHARD_WRITE_OPTIONS
    )
    num_files = max(len(stored_df.inputFiles()), 1)
    num_cores = spark.sparkContext.defaultParallelism
    return stored_df.coalesce(
        max(min(num_files, num_cores), num_files // _SHARDS_PER_TASK)
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics, with document frequencies aggregated by term hash range.

    Each row of ``rated`` holds the ``vocabulary`` of one ``shard`` within one hash ``range``, with
    the IDF (``rarity``) and ``ids`` of those terms. Term ids are assigned in hash order.
    """

    rated: DataFrame
    docs: int
    mean_words: float

    @classmethod
    def of(cls, texts_df: DataFrame) -> CorpusStatistics:
        return cls.of_shards(count_terms(texts_df.select("text")))

    @classmethod
    def of_shards(cls, term_counts_df: DataFrame) -> CorpusStatistics:
        sums = map(F.sum, ("docs", "all_words", "terms"))
        num_docs, num_words, num_lists = (
            total or 0 for total in term_counts_df.agg(*sums).first()
        )
        num_ranges = num_lists // _TERMS_PER_RANGE + 1
        ids_per_range = 2**32 // num_ranges

        def split_by_hash_range(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                vocabulary = np.frombuffer(row["vocabulary"], np.int64)
                range_ids = ((vocabulary >> 32) + 2**31) * num_ranges >> 32
                offsets = run_offsets(range_ids)
                columns = {
                    "shard": np.full(len(offsets) - 1, row["shard"]),
                    "range": range_ids[offsets[:-1]],
                    "vocabulary": as_blobs(offsets, vocabulary),
                    "list_sizes": as_blobs(
                        offsets, np.frombuffer(row["list_sizes"], np.uint16)
                    ),
                }
                yield pa.record_batch(columns)

        def add_ids_and_idf(table: pa.Table) -> pa.Table:
            offsets, hashes = from_blobs(table["vocabulary"].combine_chunks(), np.int64)
            term_indices, vocabulary = pd.factorize(hashes, sort=True)
            if len(vocabulary) > ids_per_range:
                raise ValueError(
                    "the corpus has too many distinct terms for 32-bit ids"
                )
            doc_freqs = np.bincount(
                term_indices, _decode_binary_column(table, "list_sizes", np.uint16)
            )
            idf = np.log((num_docs + 1) / (doc_freqs + 0.5)).astype(np.float32)[
                term_indices
            ]
            term_ids = (
                table["range"][0].as_py() * ids_per_range + term_indices
            ).astype(np.uint32)
            table = table.drop_columns("list_sizes").append_column(
                "ids", as_blobs(offsets, term_ids)
            )
            return table.append_column("rarity", as_blobs(offsets, idf))

        base_schema = "shard long, range long, vocabulary binary"
        vocabulary_df = term_counts_df.select("shard", "vocabulary", "list_sizes")
        by_range = vocabulary_df.mapInArrow(
            split_by_hash_range, f"{base_schema}, list_sizes binary"
        ).groupBy("range")
        idf_df = by_range.applyInArrow(
            add_ids_and_idf, f"{base_schema}, ids binary, rarity binary"
        )
        return cls(idf_df, num_docs, max(num_words, 1) / max(num_docs, 1))

    def rarity_of(self, terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct ``terms(term)`` that occur in the corpus, and their IDF."""

        def explode_terms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, hashes = from_blobs(batch["vocabulary"], np.int64)
                _, idf = from_blobs(batch["rarity"], np.float32)
                yield pa.record_batch({"term": hashes, "rarity": idf})

        idf_df = self.rated.mapInArrow(explode_terms, "term long, rarity float")
        idf_table = (
            idf_df.join(terms, "term", "left_semi").distinct().toArrow().sort_by("term")
        )
        return idf_table["term"].to_numpy(), idf_table["rarity"].to_numpy()


def build_postings(term_counts: TermCounts, avg_doc_length: float) -> np.ndarray:
    """Return a packed 32-bit posting for each element of ``term_counts.terms``."""
    _, order = _group_postings_by_document(term_counts.holders, len(term_counts.words))
    impacts = _quantize_term_frequencies(
        term_counts.counts, term_counts.holders, term_counts.words, avg_doc_length
    )
    return term_counts.terms.astype(np.uint32) << _IMPACT_BITS | impacts[order]


def _quantize_term_frequencies(
    term_freqs: np.ndarray,
    doc_indices: np.ndarray,
    doc_lengths: np.ndarray,
    avg_doc_length: float,
) -> np.ndarray:
    """Return each posting's length-normalized BM25 term-frequency factor as a quantized impact."""
    norms = K1 * (1 - B + B * doc_lengths / avg_doc_length)
    return np.ceil(term_freqs / (term_freqs + norms[doc_indices]) * _MAX_IMPACT).astype(
        np.uint8
    )


@dataclass(frozen=True)
class Shard:
    """One stored row of the index: the posting lists of the documents with the given ``numbers``.

    Each term id in ``vocabulary`` has a posting list whose length is in ``list_sizes``. Postings
    consist of ``holders`` (indices into ``numbers``) and ``impacts``. Terms that occur in only one
    document of the corpus cannot match another document and are omitted.
    """

    numbers: np.ndarray
    text_hashes: np.ndarray
    vocabulary: np.ndarray
    rarity: np.ndarray
    list_sizes: np.ndarray
    holders: np.ndarray
    impacts: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
        return (cls(*arrays) for arrays in _read_arrays(batches, _POSTING_LIST_DTYPES))

    @property
    def weights(self) -> np.ndarray:
        """Each posting's contribution to its document's BM25 score."""
        return self.rarity.repeat(self.list_sizes) * extract_impacts(self.impacts)

    def is_held_by(self, doc_mask: np.ndarray) -> np.ndarray:
        """Expand a document mask to a posting mask, in chunks that fit in the CPU cache."""
        chunks = np.array_split(
            self.holders, len(self.holders) // _POSTINGS_PER_BATCH + 1
        )
        return np.concatenate([doc_mask.take(chunk) for chunk in chunks])

    def only(self, doc_mask: np.ndarray) -> Shard:
        if doc_mask.all():
            return self
        posting_indices = np.flatnonzero(self.is_held_by(doc_mask))
        if len(posting_indices) < len(self.list_sizes) // 4:
            list_ids = self.list_sizes.cumsum(dtype=np.int64).searchsorted(
                posting_indices, "right"
            )
        else:
            list_ids = (
                np.arange(len(self.rarity), dtype=np.int32)
                .repeat(self.list_sizes)
                .take(posting_indices)
            )
        offsets = run_offsets(list_ids)
        list_ids = list_ids.take(offsets[:-1])
        return Shard(
            self.numbers[doc_mask],
            self.text_hashes[doc_mask],
            self.vocabulary.take(list_ids),
            self.rarity.take(list_ids),
            np.diff(offsets).astype(np.uint16),
            (np.cumsum(doc_mask) - 1)
            .astype(np.uint16)
            .take(self.holders.take(posting_indices)),
            self.impacts.take(posting_indices),
        )

    def renumbered(self, vocabulary: np.ndarray) -> Shard:
        """Remap term ids to their indices in the sorted ``vocabulary``, or to -1 if absent."""
        indices = np.searchsorted(vocabulary, self.vocabulary)
        in_vocabulary = np.append(vocabulary, -1).take(indices) == self.vocabulary
        return replace(self, vocabulary=np.where(in_vocabulary, indices, -1))


def extract_impacts(postings: np.ndarray) -> np.ndarray:
    """Dequantize the postings' impacts. Impact times IDF is a posting's score contribution."""
    return (postings & _MAX_IMPACT).astype(np.float32) * ((K1 + 1) / _MAX_IMPACT)


@dataclass(frozen=True)
class CorpusIndex:
    """A BM25 index backed by the ``stored`` DataFrame, with one row per shard."""

    stored: DataFrame

    @classmethod
    def of(
        cls, term_counts_df: DataFrame, doc_numbers_df: DataFrame, max_query_terms: int
    ) -> CorpusIndex:
        """Build and store an index from the output of ``count_terms``.

        ``doc_numbers_df(shard, place, number, text_hash)`` identifies the documents. A document's
        query consists of the ``max_query_terms`` rarest terms it shares with any other document.
        """
        statistics = CorpusStatistics.of_shards(term_counts_df)
        num_docs = statistics.docs
        avg_doc_length = statistics.mean_words

        def build_shard(term_counts: pa.Table, idf_table: pa.Table) -> pa.Table:
            return _build_shard_row(
                term_counts, idf_table, num_docs, avg_doc_length, max_query_terms
            )

        sorted_docs = sort_array(collect_list(struct("place", "number", "text_hash")))
        shard_docs_df = doc_numbers_df.groupBy("shard").agg(
            sorted_docs["number"].alias("numbers"),
            sorted_docs["text_hash"].alias("text_hashes"),
        )
        postings_df = term_counts_df.select(
            "shard", "words", "list_sizes", "holders", "counts", "top_count"
        )
        by_shard = postings_df.join(shard_docs_df.hint("merge"), "shard").groupBy(
            "shard"
        )
        cogrouped = by_shard.cogroup(
            statistics.rated.drop("vocabulary").groupBy("shard")
        )
        schema = ", ".join(
            f"{name} binary" for name in _POSTING_LIST_DTYPES | _QUERY_DTYPES
        )
        return cls(
            store_shards(cogrouped.applyInArrow(build_shard, f"{schema}, shard long"))
        )

    @property
    def shards(self) -> DataFrame:
        """The posting list columns expected by ``Shard.read``."""
        return self.stored.select(*_POSTING_LIST_DTYPES)

    def only(self, shard_ids: np.ndarray) -> CorpusIndex:
        """Filter the index to the given shards, skipping files that contain none of them."""
        return CorpusIndex(
            self.stored.where(col("shard").isin(np.unique(shard_ids).tolist()))
        )

    def narrowed(self, doc_mask: np.ndarray) -> CorpusIndex:
        """Filter the index with a mask indexed by document number. Scores are unchanged."""
        packed_mask = np.packbits(doc_mask)

        def filter_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            corpus_mask = np.unpackbits(packed_mask).view(bool)
            for batch in batches:
                rows = zip(
                    batch["shard"],
                    Shard.read([batch]),
                    _read_arrays([batch], _QUERY_DTYPES),
                )
                for shard_id, shard, (doc_numbers, _, offsets, terms) in rows:
                    if (shard_mask := corpus_mask[doc_numbers]).any():
                        columns = _serialize_arrays(
                            **vars(shard.only(shard_mask)),
                            query_offsets=lengths_to_offsets(
                                np.diff(offsets)[shard_mask]
                            ),
                            query_terms=terms[shard_mask.repeat(np.diff(offsets))],
                        )
                        yield pa.record_batch(columns | {"shard": [shard_id.as_py()]})

        return CorpusIndex(self.stored.mapInArrow(filter_documents, self.stored.schema))

    def queries_of(self, requested_numbers: np.ndarray) -> DataFrame:
        """Return each given document's ``number``, ``text_hash``, query ``terms`` and ``shard``."""

        def read_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(
                    batch["shard"].to_numpy(), _read_arrays([batch], _QUERY_DTYPES)
                )
                for shard_id, (doc_numbers, hashes, offsets, terms) in rows:
                    shard_ids = np.full_like(doc_numbers, shard_id)
                    columns = [doc_numbers, hashes, as_blobs(offsets, terms), shard_ids]
                    docs = pa.record_batch(
                        columns, ["number", "text_hash", "terms", "shard"]
                    )
                    yield docs.filter(np.isin(doc_numbers, requested_numbers))

        queries_df = self.stored.select("shard", *_QUERY_DTYPES)
        return queries_df.mapInArrow(
            read_queries, "number long, text_hash long, terms binary, shard long"
        )

    def documents(self, requested_numbers: np.ndarray) -> DataFrame:
        """Return the indexed ``terms`` and ``weights`` of the given documents.

        Each row also has the document's ``number`` and ``text_hash``.
        """

        def read_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for full_shard in Shard.read(batches):
                if not (
                    doc_mask := np.isin(full_shard.numbers, requested_numbers)
                ).any():
                    continue
                shard = full_shard.only(doc_mask)
                offsets, order = _group_postings_by_document(
                    shard.holders, len(shard.numbers)
                )
                columns = {
                    "number": shard.numbers,
                    "text_hash": shard.text_hashes,
                    "terms": as_blobs(
                        offsets, shard.vocabulary.repeat(shard.list_sizes)[order]
                    ),
                    "weights": as_blobs(offsets, shard.weights[order]),
                }
                yield pa.record_batch(columns)

        schema = "number long, text_hash long, terms binary, weights binary"
        return self.shards.mapInArrow(read_documents, schema)


class ShardIndex:
    """An in-memory inverted index of one shard, with documents numbered from 0."""

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, scores: np.ndarray
    ) -> None:
        order = np.argsort(terms, kind="stable")
        list_offsets = run_offsets(terms[order])
        self._offsets = offsets.tolist()
        self._docs = offsets_to_run_ids(offsets).astype(np.int32)[order]
        self._scores = scores[order]
        self._list_starts = list_offsets[:-1]
        self._list_sizes = np.diff(list_offsets)
        self._list_of_posting = np.empty(len(terms), np.int32)
        self._list_of_posting[order] = offsets_to_run_ids(list_offsets)

    def scores(self, query_doc: int, max_query_terms: int | None = None) -> np.ndarray:
        """Return every document's BM25 score for the terms ``query_doc`` shares with any other.

        If set, ``max_query_terms`` limits the query to that many terms, the rarest in the shard.
        """
        list_ids = self._list_of_posting[
            self._offsets[query_doc] : self._offsets[query_doc + 1]
        ]
        list_sizes = self._list_sizes[list_ids]
        shortest_lists = np.sort((list_sizes << 32 | list_ids)[list_sizes > 1])[
            :max_query_terms
        ]
        posting_indices = ranges(
            self._list_starts[shortest_lists & 0xFFFFFFFF], shortest_lists >> 32
        )
        return np.bincount(
            self._docs[posting_indices],
            self._scores[posting_indices],
            len(self._offsets) - 1,
        )


def _build_shard_row(
    term_counts: pa.Table,
    idf_table: pa.Table,
    num_docs: int,
    avg_doc_length: float,
    max_query_terms: int,
) -> pa.Table:
    """Build a shard's posting lists and per-document queries from its term counts and IDF."""
    idf_table = idf_table.sort_by("range")
    term_ids = _decode_binary_column(idf_table, "ids", np.uint32)
    idf = _decode_binary_column(idf_table, "rarity", np.float32)
    list_sizes, doc_indices = (
        _decode_binary_column(term_counts, name, np.uint16)
        for name in ("list_sizes", "holders")
    )
    doc_lengths = _decode_binary_column(term_counts, "words", np.int64)
    term_freqs = _decode_binary_column(
        term_counts, "counts", np.min_scalar_type(term_counts["top_count"][0].as_py())
    )
    # The threshold lies between the IDF values for document frequencies 1 and 2.
    is_shared = idf < np.log((num_docs + 1) / 2)
    posting_mask = is_shared.repeat(list_sizes)
    term_ids = term_ids[is_shared]
    idf = idf[is_shared]
    list_sizes = list_sizes[is_shared]
    doc_indices = doc_indices[posting_mask]
    term_freqs = term_freqs[posting_mask]
    impacts = _quantize_term_frequencies(
        term_freqs, doc_indices, doc_lengths, avg_doc_length
    )

    by_idf_desc = np.sort(
        -idf.view(np.int32).astype(np.int64) << 32 | np.arange(len(term_ids))
    )
    by_idf_desc &= 0xFFFFFFFF
    ranks = np.empty(len(term_ids), np.int32)
    ranks[by_idf_desc] = np.arange(len(term_ids))
    doc_rank_keys = np.sort(
        doc_indices.astype(np.int64) << 32 | ranks.repeat(list_sizes)
    )
    offsets = doc_rank_keys.searchsorted(np.arange(len(doc_lengths) + 1) << 32)
    query_lengths = np.minimum(np.diff(offsets), max_query_terms)
    query_term_indices = by_idf_desc[
        doc_rank_keys[ranges(offsets[:-1], query_lengths)] & 0xFFFFFFFF
    ]
    row = _serialize_arrays(
        numbers=term_counts["numbers"][0].values.to_numpy(),
        text_hashes=term_counts["text_hashes"][0].values.to_numpy(),
        vocabulary=term_ids,
        rarity=idf,
        list_sizes=list_sizes,
        holders=doc_indices,
        impacts=impacts,
        query_offsets=lengths_to_offsets(query_lengths),
        query_terms=term_ids[query_term_indices],
    )
    return pa.table(row | {"shard": term_counts["shard"]})


def _group_postings_by_document(
    doc_indices: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-document offsets and the indices that sort the postings by document."""
    return lengths_to_offsets(np.bincount(doc_indices, minlength=num_docs)), np.argsort(
        doc_indices, kind="stable"
    )


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, pa.BinaryArray]:
    return {
        name: as_blobs(np.array([0, len(array)]), array)
        for name, array in arrays.items()
    }


def _decode_binary_column(table: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def _read_arrays(
    batches: Iterable[pa.RecordBatch], dtypes: dict[str, type]
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            buffers = (batch[name][row].as_buffer() for name in dtypes)
            yield list(map(np.frombuffer, buffers, dtypes.values()))
