"""Tests that packing round-trips token ids exactly and that its index matches reference BM25."""

from __future__ import annotations

import functools
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf
from tokenizers import Tokenizer

from tallyhouse.llm import corpus_search, lexical_index, packing, tokenizing
from tallyhouse.llm.jobs import TOKENIZER_FILE, pack_with_checksums
from tallyhouse.llm.lexical_index import (
    CorpusIndex,
    CorpusStatistics,
    ShardIndex,
    TermCounts,
    extract_impacts,
    build_postings,
)
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tokenizing import CorpusTokenizer
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose, table
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x85\xa0 　aé中😀1.,'",
    "  ",
    "\n\n",
    "'s",
    "word",
    "<|endoftext|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@functools.cache
def tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_path(name))


def unpack_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


def rarity_of(spark, statistics, term_counts):
    vocabulary, idf = statistics.rarity_of(
        table(spark, zip(term_counts.vocabulary), "term long")
    )
    assert np.array_equal(vocabulary, term_counts.vocabulary)
    return idf


def validate_and_group_sequences(pieces, rows, window):
    """Check that the pieces reconstruct the tokenized rows with no gaps; group them by sequence."""
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id, piece.occurrence, piece.doc_tokens]
        assert (
            piece.start == len(token_ids)
            and piece.length == len(unpack_token_ids(piece.ids)) > 0
        )
        token_ids += unpack_token_ids(piece.ids)
    expected = [
        (i, *tokenizer().encode(t or "", add_special_tokens=False).ids, 0)
        for i, t in rows
    ]
    assert Counter((key[0], *ids) for key, ids in ids_by_doc.items()) == Counter(
        expected
    )
    assert all(key[2] == len(ids) for key, ids in ids_by_doc.items())
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= window
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    encode = CorpusTokenizer.from_file(tokenizer_path(name)).encoder()
    for count in (0, 1, 2000, 2000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
        ] + [""]
        offsets, ids = encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer(name).encode(t, add_special_tokens=False).ids for t in texts
        ]


def test_encoder_matches_reference_on_unicode_full_vocabulary_and_very_long_word():
    corpus_tokenizer = CorpusTokenizer.from_file(tokenizer_path())
    assert corpus_tokenizer.ranks
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    tokens = (token.decode(errors="ignore") for token in corpus_tokenizer.ranks)
    texts = ["'s ".join(characters), "\n".join(tokens), f"a {'x' * 1_100_000} b"]
    expected = [
        tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert corpus_tokenizer.encoder()(pa.array(texts))[1].tolist() == sum(expected, [])


def test_word_cache_limits_reencoding_for_large_vocabulary(monkeypatch):
    miss_counts = []
    original_encode_words = tokenizing._CachedWordEncoder._encode_words

    def spy_encode_words(self, words):
        miss_counts.append(len(words))
        return original_encode_words(self, words)

    monkeypatch.setattr(
        tokenizing._CachedWordEncoder, "_encode_words", spy_encode_words
    )
    texts = pa.array(
        [" ".join(f"w{n}x{word}" for word in range(1000)) for n in range(200)]
    )
    encode = CorpusTokenizer.from_file(tokenizer_path()).encoder()
    assert np.array_equal(encode(texts)[1], encode(texts)[1])
    assert 200_000 <= sum(miss_counts) < 220_000


def test_word_cache_handles_slot_collisions_and_shared_prefixes(monkeypatch):
    for name, value in {
        "_SLOT_BITS": 3,
        "_MAX_KNOWN_WORDS": 300,
        "_BYTES_AT_ONCE": 50,
    }.items():
        monkeypatch.setattr(tokenizing, name, value)
    words = [
        "a" * size + suffix
        for size in (6, 7, 13, 14, 15, 30)
        for suffix in ("", "\0", "b", "é")
    ]
    rng = random.Random(0)
    encode = CorpusTokenizer.from_file(tokenizer_path()).encoder()
    texts = [" ".join(rng.choices(words, k=rng.randrange(8))) for _ in range(500)]
    offsets, ids = encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_every_text_is_read_once(spark):
    rows = [(n, generate_prose(n, 40)) for n in range(30)]
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(spark, rows).withColumn("text", count_reads("text"))
    validate_and_group_sequences(
        pack_documents(docs, tokenizer_path()).collect(), rows, 1024
    )
    assert read_count.value == len(rows)


def test_tokenizer_is_parsed_only_on_executors(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "Tokenizer", None)
    docs = documents(spark, [(1, generate_prose(1, 40))])
    separator = 70_000
    (piece,) = pack_documents(docs, tokenizer_path(), separator_id=separator).collect()
    expected = tokenizer().encode(generate_prose(1, 40), add_special_tokens=False).ids
    assert unpack_token_ids(piece.ids) == [*expected, separator]


def test_building_seed_queries_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    seeds = np.arange(20_000)
    terms = rng.integers(50_000, size=(20_000, 48), dtype=np.uint32)
    order = rng.permutation(seeds)
    columns = {
        "number": order,
        "text_hash": -order,
        "terms": list(map(bytes, terms[order])),
    }
    query_table = pa.Table.from_batches(
        pa.table(columns | {"shard": order}).to_batches(700)
    )
    index = SimpleNamespace(
        queries_of=lambda _: SimpleNamespace(toArrow=lambda: query_table)
    )
    tracemalloc.start()
    try:
        queries, query_indices = corpus_search._build_seed_queries(
            index, seeds, np.zeros(len(seeds), bool)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        queries.vocabulary[queries.terms].reshape(terms.shape)[query_indices], terms
    )
    assert peak < 4 * terms.nbytes


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    rng = random.Random(0)
    bags = [
        Counter(f"w{int(rng.paretovariate(0.5))}" for _ in range(5 + n))
        for n in range(60)
    ]
    texts = [", ".join(bag.elements()).upper() for bag in bags]
    statistics = CorpusStatistics.of(documents(spark, enumerate(texts)))
    term_counts = TermCounts.of(pa.array(texts[:20]))
    postings = build_postings(term_counts, statistics.mean_words)
    weights = rarity_of(spark, statistics, term_counts)[
        term_counts.terms
    ] * extract_impacts(postings)
    index = ShardIndex(term_counts.offsets, term_counts.terms, weights)

    def bm25(term, bag):
        doc_freq = sum(term in other for other in bags)
        norm = 1.2 * (
            0.25 + 0.75 * bag.total() / np.mean([other.total() for other in bags])
        )
        idf = math.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * bag[term] * 2.2 / (bag[term] + norm)

    expected = [sum(bm25(term, bag) for term in bags[19]) for bag in bags[:19]]
    assert index.scores(19)[:19] == pytest.approx(expected, rel=0.04)


def test_document_frequencies_do_not_collide_in_large_vocabulary(spark):
    texts = [" ".join(f"w{n}x{term}" for term in range(1000)) for n in range(100)]
    statistics = CorpusStatistics.of(documents(spark, enumerate(texts)))
    idf = rarity_of(spark, statistics, TermCounts.of(pa.array(texts)))
    assert len(idf) == 100_000 and np.allclose(idf, math.log(101 / 1.5))


def test_packs_edge_case_documents_losslessly(spark):
    rows = make_edge_case_documents() + [
        (n, generate_prose(n, 10 * n)) for n in range(1, 60)
    ]
    pieces = pack_with_checksums(documents(spark, rows)).collect()
    assert len(validate_and_group_sequences(pieces, rows, 1024)) == math.ceil(
        sum(p.length for p in pieces) / 1024
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_windows_are_filled_with_documents_from_seed_topic(spark):
    rng = random.Random(0)
    terms = [[0, *rng.sample(range(1, 30), 11)] for _ in range(300)]
    rows = [
        (n, " ".join(f"t{n % 5}x{term}" for term in doc_terms))
        for n, doc_terms in enumerate(terms)
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path(), 128, query_terms=3
    ).collect()
    topics = [
        {p.doc_id % 5 for p in sequence}
        for sequence in validate_and_group_sequences(pieces, rows, 128)
    ]
    # All documents in a topic share a term, so a window mixes topics only when one is exhausted.
    assert (
        len(topics) > 100
        and sum(len(window_topics) > 1 for window_topics in topics) <= 4
    )


def test_seed_finds_its_only_neighbour_across_shards(spark):
    rows = [(n, f"w{n % 40} {'.,'[n // 40]}") for n in range(80)]
    (doc_tokens,) = {
        len(tokenizer().encode(text, add_special_tokens=False).ids) + 1
        for _, text in rows
    }
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(), 2 * doc_tokens, shard_bytes=100
    )
    sequences = validate_and_group_sequences(packed.collect(), rows, 2 * doc_tokens)
    pairs = sorted([piece.doc_id for piece in sequence] for sequence in sequences)
    assert pairs == [[n, n + 40] for n in range(40)]


def test_windows_use_top_scoring_unused_documents_across_shards(spark):
    rows = [(n, generate_prose(n, 10 + n % 30)) for n in range(400)]
    docs = documents(spark, rows)
    term_counts = TermCounts.of(pa.array([text for _, text in rows]))
    statistics = CorpusStatistics.of(docs)
    postings = build_postings(term_counts, statistics.mean_words)
    weights = rarity_of(spark, statistics, term_counts)[
        term_counts.terms
    ] * extract_impacts(postings)
    unsharded = ShardIndex(term_counts.offsets, term_counts.terms, weights)
    packed = pack_documents(docs, tokenizer_path(), 200, shard_bytes=4000)
    sequences = validate_and_group_sequences(packed.collect(), rows, 200)
    is_unused = np.ones(len(rows), bool)
    for seed, *neighbours in sorted(
        sequences, key=lambda pieces: pieces[0].sequence_id
    ):
        scores, is_unused[seed.doc_id] = unsharded.scores(seed.doc_id), False
        for piece in neighbours:
            assert scores[piece.doc_id] == pytest.approx(scores[is_unused].max())
            is_unused[piece.doc_id] = piece.start + piece.length < piece.doc_tokens


def test_full_document_query_reads_terms_only_from_seed_shard(spark, monkeypatch):
    shards_read = []
    original_documents = CorpusIndex.documents

    def spy_documents(index, requested):
        shards_read.append(index.stored.count())
        return original_documents(index, requested)

    monkeypatch.setattr(CorpusIndex, "documents", spy_documents)
    docs = documents(spark, [(n, f"w{n % 20} x{n}") for n in range(40)])
    hashed = docs.selectExpr(
        "doc_id", "text", "xxhash64(text) AS text_hash", "0L AS copy"
    )
    index, _ = packing._build_corpus_index(hashed, shard_bytes=30, query_terms=48)
    seeds = np.array([5, 33])
    is_full_query = np.array([False, True])
    hits = corpus_search.best_neighbours(
        index, seeds, is_full_query, np.ones(40, bool), depth=3
    )
    assert [seed_hits.tolist() for seed_hits in hits] == [[25], [13, 0, 1]]
    assert shards_read == [1] and index.stored.count() > 5


def test_deduplicates_queries_for_seeds_with_identical_text(spark, monkeypatch):
    query_batches = []
    queries_cls = corpus_search.Queries

    def spy_queries(*arrays):
        query_batches.append(queries_cls(*arrays))
        return query_batches[-1]

    monkeypatch.setattr(corpus_search, "Queries", spy_queries)
    rows = [(n, generate_prose(n, 40)) for n in range(30)] * 3
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(), 200, shard_bytes=20_000
    )
    validate_and_group_sequences(packed.collect(), rows, 200)
    assert len(query_batches[0].text_hashes) == 30


def test_search_tasks_read_shards_in_bounded_arrow_batches(spark, monkeypatch):
    batch_sizes = []
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def spy_best_neighbours(index, *args):
        batch_sizes.extend(
            row.size
            for row in index.shards.mapInArrow(measure_batches, "size long").collect()
        )
        return corpus_search.best_neighbours(index, *args)

    monkeypatch.setattr(packing, "best_neighbours", spy_best_neighbours)
    rng = random.Random(0)
    original_value = spark.conf.get(conf_key)
    rows = [
        (n, " ".join(f"w{term}" for term in rng.sample(range(9000), 500)))
        for n in range(200)
    ]
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(), shard_bytes=50_000
    )
    validate_and_group_sequences(packed.collect(), rows, 1024)
    assert 0 < max(batch_sizes) < 200_000 and spark.conf.get(conf_key) == original_value


def test_index_compaction_bounds_read_amplification_and_preserves_hits(
    spark, monkeypatch
):
    indexes, read_ratios = [], []

    def spy_best_neighbours(index, seeds, is_full_query, is_unused, depth):
        args = seeds, is_full_query, is_unused, depth
        hits = corpus_search.best_neighbours(index, *args)
        if indexes and index is not indexes[0]:
            full_index_hits = corpus_search.best_neighbours(indexes[0], *args)
            assert all(map(np.array_equal, hits, full_index_hits))
        doc_numbers = b"".join(
            row.numbers for row in index.stored.select("numbers").collect()
        )
        read_ratios.append(len(doc_numbers) // 8 / is_unused.sum())
        indexes.append(index)
        return hits

    monkeypatch.setattr(packing, "best_neighbours", spy_best_neighbours)
    monkeypatch.setattr(packing, "_HITS_PER_PASS", 40 * packing._MIN_SEARCH_DEPTH)
    rows = [(n, generate_prose(n, 30)) for n in range(100)]
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(), 100, shard_bytes=4000
    )
    validate_and_group_sequences(packed.collect(), rows, 100)
    assert max(read_ratios) <= 2 and indexes[-1] is not indexes[0]
    assert not any(index.stored.storageLevel.useMemory for index in indexes)


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.random.default_rng(0).choice(
        [-(2**63), -2, -1, 4, 5, 2**62 + 1, 2**62], 1000
    )
    sorted_hashes, order = lexical_index._sort_hashes(hashes)
    assert np.array_equal(order, np.argsort(hashes, kind="stable"))
    assert np.array_equal(sorted_hashes, hashes[order])


@pytest.mark.parametrize("unused, tasks", [(1, 4), (400_000, 8), (10_000_000, 12)])
def test_search_coalesces_partitions_when_fewer_documents_remain(spark, unused, tasks):
    shards = corpus_search._coalesce_small_tasks(
        spark.range(120, numPartitions=12), unused
    )
    assert shards.rdd.getNumPartitions() == tasks and shards.count() == 120


@pytest.mark.parametrize("shard_bytes", [100, 5000])
def test_texts_without_neighbours_leave_no_gaps_across_shards(spark, shard_bytes):
    rows = make_edge_case_documents() + [(n, "") for n in range(300)]
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(), 100, shard_bytes=shard_bytes
    )
    pieces = packed.collect()
    assert len(validate_and_group_sequences(pieces, rows, 100)) == math.ceil(
        sum(p.length for p in pieces) / 100
    )


@pytest.mark.parametrize("ids", [range(0, 400, 2), [0] * 200, [None] * 200])
def test_duplicates_are_balanced_across_shards_regardless_of_partitioning(spark, ids):
    rows = [(n, generate_prose(n, 30)) for n in range(1, 400, 2)] + [
        (n, generate_prose(0, 30)) for n in ids
    ]
    docs = documents(spark, rows)
    pack = functools.partial(
        pack_documents, tokenizer_path=tokenizer_path(), shard_bytes=20_000
    )
    pieces = pack(docs).collect()
    validate_and_group_sequences(pieces, rows, 1024)
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert len(docs_per_shard) >= 8 and max(docs_per_shard.values()) < 70
    assert_same_rows(pack(docs.repartition(3)), pieces)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    encoded_rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes()) for *position, ids in rows
    ]
    pieces = table(
        spark, encoded_rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces, window=8, padding_id=9).collect())
    actual = [(row.length, row.offsets, unpack_token_ids(row.ids)) for row in sequences]
    assert actual == [(3, [0, 2], [5, 6, 7, 9, 9, 9, 9, 9]), (4, [0], [1, 2, 3, 4])]


def test_handles_empty_input(spark):
    assert pack_with_checksums(documents(spark, [])).isEmpty()
