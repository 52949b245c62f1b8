"""Pack documents into training sequences so that related texts share a context window.

Each window starts with a seed document. A BM25 index ranks all unused documents in the corpus by
similarity to the seed, and the window is filled greedily in rank order. A document that overflows
is split, and its remainder is prioritized as a seed, so only the last sequence needs padding.

Seeds are queried in batches against all index shards, then assigned their neighbours sequentially.
A seed whose hits were consumed by earlier seeds is retried in a later pass. Once the unused
documents fit in one shard, a single task packs them using the same rule.
"""

from __future__ import annotations

import contextlib
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    as_blobs,
    as_lists,
    from_blobs,
    lengths_to_offsets,
    ranges,
)
from tallyhouse.llm.corpus_search import best_neighbours
from tallyhouse.llm.lexical_index import (
    CorpusIndex,
    ExtraShardColumns,
    ShardIndex,
    count_terms,
    store_shards,
)
from tallyhouse.llm.tables import select_id_and_text, salt_hot_doc_ids
from tallyhouse.llm.tokenizing import CorpusTokenizer
from tallyhouse.sources.parquet import set_aside

_DOC_KEY_COLUMNS = ("doc_id", "text_hash", "copy")
# A span is a contiguous range of a document's tokens, plus its position in the concatenated output.
_SPAN_COLUMNS = ("number", "start", "length", "position")
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    occurrence long, ids binary"""
_SEQUENCES_PER_SHARD = 2**32
# Each index shard stores its own vocabulary, so fewer, larger shards are faster to scan.
_INDEX_SHARD_FACTOR = 4
_MAX_INDEX_SHARD_BYTES = 16 << 20
_MAX_BATCH_BYTES = 6 << 20
_MIN_BATCH_BYTES = 64 << 10
_IDS_PER_BATCH = 1 << 20
_HITS_PER_PASS = 1 << 21
_MIN_SEARCH_DEPTH = 64
_MAX_BUFFERED_SPANS = 1 << 17
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    separator_id: int = 0,
    shard_bytes: int = 4 << 20,
    query_terms: int = 48,
) -> DataFrame:
    """Tokenize each document, append ``separator_id`` and split the ids into sequence pieces.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within that document's ``doc_tokens``
    tokens, a ``sequence_id`` and ``offset`` in the output, and ``ids`` as little-endian 32-bit
    integers. Neighbours are searched by the seed's ``query_terms`` rarest terms first, then by all
    its terms; ties go to the smaller id. Exact duplicates of the seed rank last. Tokens are
    shuffled once, and the result is independent of partitioning. The upper 32 bits of
    ``sequence_id`` group sequences into shards of about ``shard_bytes`` of text; an index shard
    covers up to four times as much. Every seed searches the whole index, so the cost is quadratic
    in corpus size, and the driver holds a few numbers per document.

    A null or empty text produces only the separator. Every row is packed, even if its id is null;
    ``occurrence`` distinguishes duplicate rows. Empty input produces no pieces, and other input
    columns are ignored. Only the driver needs access to the tokenizer file.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer = CorpusTokenizer.from_file(tokenizer_path)
    index_shard_bytes = min(_INDEX_SHARD_FACTOR * shard_bytes, _MAX_INDEX_SHARD_BYTES)

    hashed_docs = salt_hot_doc_ids(texts).withColumn("text_hash", xxhash64("text"))
    # Add a fixed per-row overhead, since even an empty text takes up space in its shard.
    hashed_docs = hashed_docs.withColumn(
        "text_bytes", octet_length("text").cast("long") + 256
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    token_columns = _token_columns(broadcast_tokenizer, separator_id)
    index, corpus = _build_corpus_index(
        hashed_docs, index_shard_bytes, query_terms, token_columns
    )
    broadcast_tokenizer.destroy()
    (corpus_bytes,) = corpus.docs.agg(F.sum("text_bytes")).first()
    if not corpus_bytes:
        return spark.createDataFrame([], _PIECE_SCHEMA)

    shard_count = math.ceil(corpus_bytes / shard_bytes)
    doc_lengths_df = corpus.docs.orderBy("number").select(col("doc_tokens").cast("int"))
    doc_lengths = doc_lengths_df.toArrow()["doc_tokens"].to_numpy()
    with (
        _enable_shuffle_cleanup(spark),
        _limit_arrow_batch_bytes(spark, min(shard_bytes, _MAX_BATCH_BYTES)),
    ):
        spans = _place_documents(index, doc_lengths, shard_count, window, query_terms)
    docs = corpus.docs.select(
        "number", "shard", "place", "doc_id", "doc_tokens", "occurrence"
    )
    sequences_per_shard = math.ceil(doc_lengths.sum() / window / shard_count)
    return _split_into_pieces(
        corpus.shards, docs.join(spans, "number"), window, sequences_per_shard
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return the ``ids``, unpadded ``length`` and piece ``offsets`` for each ``sequence_id``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(window).cast("int")
    )
    padded_ids = rpad(
        concatenated_ids, 4 * padded_length, lit(padding_id.to_bytes(4, "little"))
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", offsets, padded_ids.alias("ids"))


def _enable_shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Have Spark delete shuffle files after each query so they do not accumulate across passes."""
    return _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def _limit_arrow_batch_bytes(
    spark: SparkSession, batch_bytes: int
) -> contextlib.AbstractContextManager:
    """Limit the Arrow batches sent to Python workers to about ``batch_bytes``.

    Each index row is a whole shard. By default a batch would contain dozens of them, and each task
    holds several copies of a batch outside the JVM heap.
    """
    return _override_setting(
        spark, _ARROW_BATCH_BYTES_SETTING, str(max(batch_bytes, _MIN_BATCH_BYTES))
    )


@contextlib.contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def _token_columns(
    tokenizer: Broadcast[CorpusTokenizer], separator_id: int
) -> ExtraShardColumns:
    """Define a shard's per-document ``doc_tokens`` and its ``ids``, compressed for the shuffle."""

    def tokenize_shard(texts: pa.Array) -> dict[str, pa.Array]:
        offsets, ids = tokenizer.value.encode(texts)
        id_type = np.promote_types(
            tokenizer.value.id_type, np.min_scalar_type(separator_id)
        )
        separated_ids = np.insert(
            ids.astype(id_type, copy=False), offsets[1:], separator_id
        )
        compressed_ids = pa.Codec("zstd", 2).compress(separated_ids, asbytes=True)
        return {
            "doc_tokens": as_lists(np.array([0, len(texts)]), np.diff(offsets) + 1),
            "ids": pa.array([compressed_ids]),
            "id_type": pa.array([id_type.str]),
        }

    return ExtraShardColumns(
        ["doc_tokens array<long>", "ids binary", "id_type string"], tokenize_shard
    )


@dataclass(frozen=True)
class _ShardedCorpus:
    """Materialized ``shards`` from one scan, and their ``docs`` keyed by ``shard`` and ``place``."""

    shards: DataFrame
    docs: DataFrame


def _build_corpus_index(
    hashed_docs: DataFrame,
    shard_bytes: int,
    query_terms: int,
    extra_columns: ExtraShardColumns | None = None,
) -> tuple[CorpusIndex, _ShardedCorpus]:
    """Build and materialize the index and its sharded corpus in a single scan of the texts."""
    with (
        _limit_arrow_batch_bytes(hashed_docs.sparkSession, shard_bytes),
        _enable_shuffle_cleanup(hashed_docs.sparkSession),
    ):
        shards = store_shards(count_terms(hashed_docs, shard_bytes, extra_columns))
        array_columns = [
            name for name, dtype in shards.dtypes if dtype.startswith("array")
        ]
        exploded_docs = posexplode(arrays_zip(*array_columns)).alias("place", "doc")
        docs = _assign_doc_numbers(
            shards.select("shard", exploded_docs).select("shard", "place", "doc.*")
        )
        return CorpusIndex.of(shards, docs, query_terms), _ShardedCorpus(shards, docs)


def _assign_doc_numbers(docs: DataFrame) -> DataFrame:
    """Add an ``occurrence`` index for duplicates and a sequential ``number`` ordered by ``doc_id``.

    The numbering is deterministic regardless of partitioning.
    """
    duplicate_index = (
        row_number().over(
            Window.partitionBy(*_DOC_KEY_COLUMNS).orderBy("shard", "place")
        )
        - 1
    )
    sorted_docs = set_aside(
        docs.withColumn("occurrence", col("copy") + duplicate_index)
        .orderBy(asc_nulls_last("doc_id"), "text_hash", "occurrence")
        .withColumns(
            {"part": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_docs.groupBy("part").agg(F.min("rank"), F.count("*"))
    partition_offsets, doc_count = {}, 0
    for partition, first_rank, count in sorted(partition_stats.collect()):
        partition_offsets[partition] = doc_count - first_rank
        doc_count += count
    offsets = [
        partition_offsets.get(partition, 0)
        for partition in range(max(partition_offsets, default=0) + 1)
    ]
    offset = lit(np.array(offsets, np.int64))[col("part")]
    return sorted_docs.withColumn("number", col("rank") + offset)


def _place_documents(
    index: CorpusIndex,
    doc_lengths: np.ndarray,
    shard_count: int,
    window: int,
    query_terms: int,
) -> DataFrame:
    """Pack all documents and return their spans. ``doc_lengths`` holds their token counts."""
    spark = index.shards.sparkSession
    packer = _WindowPacker(doc_lengths, window)
    remaining = packer.left
    depth = _MIN_SEARCH_DEPTH
    span_buffer = []
    flushed_dfs = []

    def exceeds_one_shard() -> bool:
        remaining_fraction = max(
            np.count_nonzero(remaining) / len(remaining),
            remaining.sum() / doc_lengths.sum(),
        )
        return remaining_fraction > 1 / shard_count and remaining.sum() >= window

    with contextlib.closing(
        _CompactingIndex(index, len(doc_lengths))
    ) as compacting_index:
        while exceeds_one_shard():
            seeds = packer.next_seeds(max(_HITS_PER_PASS // depth, 1))
            new_spans, pending_count = _run_packing_pass(
                compacting_index.covering(remaining > 0), packer, seeds, depth
            )
            span_buffer.append(new_spans)
            # When seeds contend for the same documents, fewer seeds with more hits each pack more.
            if pending_count > len(seeds) / 2:
                depth = min(4 * depth, max(window, math.isqrt(_HITS_PER_PASS * window)))
            elif pending_count < len(seeds) / 8:
                depth = max(depth // 2, _MIN_SEARCH_DEPTH)
            if (
                sum(map(len, span_buffer)) >= _MAX_BUFFERED_SPANS
                or not exceeds_one_shard()
            ):
                flushed_dfs.append(
                    set_aside(
                        spark.createDataFrame(_to_span_table(*np.vstack(span_buffer).T))
                    )
                )
                span_buffer = []
        spans = _place_last_shard(compacting_index.index, packer, query_terms)
        if compacting_index.index is not index:
            spans = set_aside(spans)
    for flushed_df in flushed_dfs:
        spans = spans.unionByName(flushed_df)
    return spans


def _run_packing_pass(
    index: CorpusIndex, packer: _WindowPacker, seeds: np.ndarray, depth: int
) -> tuple[np.ndarray, int]:
    """Return one pass's span rows and pending seed count. Search hits are freed after the pass."""
    expanded_seeds = seeds[packer.needs_all_terms[seeds]]
    query_docs = np.concatenate([seeds, expanded_seeds])
    uses_all_terms = np.arange(len(query_docs)) >= len(seeds)
    hits = best_neighbours(index, query_docs, uses_all_terms, packer.left > 0, depth)
    expanded_hits = dict(zip(expanded_seeds.tolist(), hits[len(seeds) :]))
    spans = array("q")
    pending_count = 0
    for seed, neighbours in zip(seeds.tolist(), hits):
        if len(neighbours) < depth:
            packer.needs_all_terms[seed] = True
            if (extra_hits := expanded_hits.get(seed)) is not None:
                neighbours = np.append(
                    neighbours,
                    extra_hits[(extra_hits != seed) & ~np.isin(extra_hits, neighbours)],
                )
        spans.extend(chain.from_iterable(packer.fill(seed, neighbours)))
        pending_count += packer.left[seed] > 0
    return np.array(spans).reshape(-1, len(_SPAN_COLUMNS)), pending_count


class _CompactingIndex:
    """Compacts an ``index`` by dropping used documents once they make up at least half of it.

    Every pass scans the whole index. Compacted indexes are cached until ``close``; combined, they
    hold fewer documents than the original.
    """

    def __init__(self, index: CorpusIndex, docs: int) -> None:
        self.index = index
        self._docs = docs
        self._cached = []

    def covering(self, is_unused: np.ndarray) -> CorpusIndex:
        if (unused_count := np.count_nonzero(is_unused)) <= self._docs / 2:
            self.index, self._docs = self.index.narrowed(is_unused), unused_count
            self._cached.append(self.index.stored.cache())
        return self.index

    def close(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()


class _WindowPacker:
    """Packs full windows sequentially. ``left`` holds each document's remaining token count."""

    def __init__(self, doc_lengths: np.ndarray, window: int) -> None:
        self.sizes = doc_lengths
        self.left = doc_lengths.copy()
        self.window = window
        self.position = 0
        self.needs_all_terms = np.zeros(len(doc_lengths), bool)

    def next_seeds(self, count: int) -> np.ndarray:
        is_partial = (self.left > 0) & (self.left < self.sizes)
        candidates = [
            np.flatnonzero(mask)[:count]
            for mask in (is_partial, self.left == self.sizes)
        ]
        return np.concatenate(candidates)[:count]

    def fill(
        self, seed: int, neighbours: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Pack ``seed``, fill its last window with unused ``neighbours`` and return the spans.

        Nothing is packed if the neighbours cannot fill the window.
        """
        if not (seed_length := int(self.left[seed])):
            return []
        allocations = [(seed, seed_length)]
        capacity = -seed_length % self.window
        for doc in neighbours[self.left[neighbours] > 0]:
            if not capacity:
                break
            allocations.append((int(doc), length := min(capacity, int(self.left[doc]))))
            capacity -= length
        return (
            [] if capacity else [self._take(doc, length) for doc, length in allocations]
        )

    def _take(self, doc: int, length: int) -> tuple[int, int, int, int]:
        span = doc, int(self.sizes[doc] - self.left[doc]), length, self.position
        self.left[doc] -= length
        self.position += length
        return span


def _to_span_table(*columns: np.ndarray) -> pa.Table:
    return pa.table(
        [column.astype(np.int64) for column in columns], list(_SPAN_COLUMNS)
    )


def _place_last_shard(
    index: CorpusIndex, packer: _WindowPacker, query_terms: int
) -> DataFrame:
    """Pack the remaining documents from all index shards in one task and return their spans."""
    unused_docs = np.flatnonzero(packer.left)
    window = packer.window
    position = packer.position
    remaining = packer.left[unused_docs]
    packed_lengths = packer.sizes[unused_docs] - remaining

    def pack_shard(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("number")
        offsets, terms = from_blobs(docs["terms"].combine_chunks(), np.uint32)
        _, weights = from_blobs(docs["weights"].combine_chunks(), np.float32)
        shard_index = ShardIndex(offsets, terms, weights)
        text_hashes = docs["text_hash"].to_numpy()
        spans = _fill_windows(
            shard_index, remaining.tolist(), text_hashes, window, query_terms
        )
        doc, start, length = np.array(list(spans)).T
        positions = position + lengths_to_offsets(length)[:-1]
        return _to_span_table(
            unused_docs[doc], packed_lengths[doc] + start, length, positions
        )

    return (
        index.documents(unused_docs)
        .groupBy(lit("all"))
        .applyInArrow(pack_shard, _SPAN_SCHEMA)
    )


def _split_into_pieces(
    shards: DataFrame, doc_spans: DataFrame, window: int, sequences_per_shard: int
) -> DataFrame:
    """Slice each shard's ``ids`` by ``doc_spans``, splitting the spans at window boundaries."""

    def split_shard(shard: pa.Table, spans: pa.Table) -> pa.Table:
        # Sort the spans to match the order of their token ids in the shard.
        spans = spans.sort_by([("place", "ascending"), ("start", "ascending")])
        span_starts, span_lengths = (
            spans[name].to_numpy() for name in ("position", "length")
        )
        piece_counts = (
            (span_starts + span_lengths - 1) // window - span_starts // window + 1
        )
        sequence = ranges(span_starts // window, piece_counts)
        span_index = np.arange(len(piece_counts)).repeat(piece_counts)
        piece_starts = np.maximum(span_starts[span_index], sequence * window)
        piece_lengths = (
            np.minimum(
                (span_starts + span_lengths)[span_index], (sequence + 1) * window
            )
            - piece_starts
        )
        id_type = np.dtype(shard["id_type"][0].as_py())
        decompressed_size = int(span_lengths.sum()) * id_type.itemsize
        piece_rows = spans.take(span_index)
        ids = np.frombuffer(
            pa.decompress(shard["ids"][0].as_buffer(), decompressed_size, "zstd"),
            id_type,
        )
        pieces = {
            "doc_id": piece_rows["doc_id"],
            "start": piece_rows["start"].to_numpy()
            + piece_starts
            - span_starts[span_index],
            "length": piece_lengths,
            "doc_tokens": piece_rows["doc_tokens"],
            "sequence_id": sequence // sequences_per_shard * _SEQUENCES_PER_SHARD
            + sequence % sequences_per_shard,
            "offset": piece_starts % window,
            "occurrence": piece_rows["occurrence"],
            "ids": as_blobs(lengths_to_offsets(piece_lengths), ids.astype("<u4")),
        }
        return pa.Table.from_batches(
            pa.table(pieces).to_batches(_IDS_PER_BATCH // window + 1)
        )

    tokens_by_shard = shards.select("shard", "ids", "id_type").groupBy("shard")
    return tokens_by_shard.cogroup(doc_spans.groupBy("shard")).applyInArrow(
        split_shard, _PIECE_SCHEMA
    )


def _fill_windows(
    index: ShardIndex,
    doc_lengths: list[int],
    text_hashes: np.ndarray,
    window: int,
    query_terms: int,
) -> Iterator[tuple[int, int, int]]:
    """Pack a shard into consecutive windows, yielding (document, start, length) for each piece."""
    is_unused = np.ones(len(doc_lengths), bool)

    def iter_unused_neighbours(seed: int) -> Iterator[int]:
        differs_from_seed = text_hashes != text_hashes[seed]
        for term_limit in (query_terms, None):
            if (is_candidate := is_unused & differs_from_seed).any():
                scores = index.scores(seed, term_limit) * is_candidate
                while scores[best_doc := scores.argmax()] > 0:
                    scores[best_doc] = 0
                    yield best_doc
        yield from np.flatnonzero(is_unused & differs_from_seed)
        yield from np.flatnonzero(is_unused)

    doc, capacity = 0, window
    while doc is not None:
        is_unused[doc], start = False, 0
        while start < doc_lengths[doc]:
            if capacity == window:
                neighbours = iter_unused_neighbours(doc)
            length = min(capacity, doc_lengths[doc] - start)
            yield doc, start, length
            start = start + length
            capacity = capacity - length or window
        doc = next(neighbours, None)
