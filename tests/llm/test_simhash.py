"""Tests for SimHash near-duplicate grouping, using all-pairs comparison as the reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import EDGE_SCHEMA, connected_components
from tallyhouse.llm.jobs import simhash_groups
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, read_rows, settings


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_components_brute_force(rows, radius):
    """Label each (doc_id, fingerprint) row with the smallest id in its connected component."""
    fingerprints = np.array([value for _, value in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, np.inf).min(axis=1), labels
    ):
        labels = new_labels
    return [
        (*row, None if label == np.inf else int(label))
        for row, label in zip(rows, labels)
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    long_text = generate_prose(1, 3000)
    rows = [
        *make_edge_case_documents(),
        *((n, f"{long_text} word{n}") for n in range(6)),
        (9, "ONE"),
    ]
    expected = find_components_brute_force(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 2
    )
    actual = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        actual,
        [(doc_id, to_signed_int64(value), label) for doc_id, value, label in expected],
    )


@pytest.mark.parametrize("radius, tile_size", [(2, 4), (3, 64)])
def test_tiling_preserves_connectivity_in_chains_and_dense_clusters(
    spark, as_if_large, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = [
        0,
        1,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(60)),
    ]
    for _ in range(700):
        parent = rng.choice(
            [fingerprints[-1], fingerprints[5], rng.choice(fingerprints)]
        )
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    rows = list(zip(rng.sample(range(10_000), len(fingerprints)), fingerprints))
    fingerprints_df = table(
        spark,
        [(i, to_signed_int64(v)) for i, v in rows],
        "doc_id long, fingerprint long",
    )
    expected = [
        (i, to_signed_int64(v), label)
        for i, v, label in find_components_brute_force(rows, radius)
    ]
    assert_same_rows(group_fingerprints(fingerprints_df, radius, tile_size), expected)


def test_long_chain_across_partitions_forms_one_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = table(
        spark, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            connected_components(edges), [(node, 0) for node in range(1, 200)]
        )


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    expected = [
        (1, generate_prose(1, 50), "a"),
        (2, generate_prose(2, 50), None),
        (3, None, "b"),
        (None, "no id", "c"),
    ]
    duplicates = [
        expected[0],
        (7, generate_prose(2, 50).replace(" ", "\n "), "z"),
        (8, "", "z"),
    ]
    actual = drop_near_duplicates(documents(spark, duplicates + expected))
    assert_same_rows(actual, documents(spark, expected))


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    expected = [
        (doc_id, generate_prose(n, 50))
        for n, doc_id in enumerate([None, None, None, 1, 1, 2])
    ]
    duplicates = [
        expected[0],
        (None, generate_prose(3, 50)),
        (2, generate_prose(3, 50)),
        (2, generate_prose(4, 50)),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], fingerprint(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    ]
    expected = [
        (i, f"{value:016x}", label)
        for i, value, label in find_components_brute_force(rows, 2)
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected)
