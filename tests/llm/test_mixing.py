"""Check source targets against hand-computed values and budget fitting against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.jobs import source_mix
from tallyhouse.llm.mixing import (
    fit_budget,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from tallyhouse.llm.tables import take_copies
from tests.llm.corpus import documents, make_edge_case_documents, table, split_words
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, read_rows, settings

WEIGHTS_SCHEMA = "source string, weight double"


@hypothesis_settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_is_optimal_for_small_budgets(histogram, data):
    sizes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    candidates = np.array(
        list(itertools.product(*(range(count + 1) for count in counts)))
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert (
        abs(sizes @ selected_counts - budget)
        == np.abs(candidates @ sizes - budget).min()
    )


def test_fit_budget_meets_large_budget_and_preserves_length_distribution():
    sizes = np.arange(5000)
    counts = np.random.default_rng(0).integers(10**6, 10**8, len(sizes))
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected_counts == budget
    assert selected_counts[1:] / counts[1:] == pytest.approx(1 / 3, abs=0.02)


def test_redistributes_excess_until_targets_are_within_repeat_limit(spark):
    sizes = {"tiny": 10, "small": 100, None: 590, "unweighted": 300, "empty": 0}
    totals_df = table(spark, sizes.items(), "source string, source_size long")
    weight_rows = [("tiny", 5), ("small", 1), ("small", 1), (None, 1), ("empty", 9)]
    weights_df = table(spark, weight_rows, WEIGHTS_SCHEMA)
    expected = {
        "tiny": 30.0,
        "small": 300.0,
        None: 670.0,
        "unweighted": 0.0,
        "empty": 0.0,
    }
    actual_df = compute_source_targets(
        totals_df, weights_df, budget_share=1.0, max_repeats=3
    )
    assert_same_rows(
        actual_df, [(name, sizes[name], target) for name, target in expected.items()]
    )


def test_meets_targets_with_edge_cases_and_duplicates_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 60), rng.choice(["a", "", None])) for n in range(600)
    ]
    rows += [(n, "same text again", "a") for n in range(600, 1000)] + rows[:50]
    rows += [(*row, "odd") for row in make_edge_case_documents()]
    docs_df = documents(spark, rows)
    weights_df = table(
        spark, [("a", 1), ("", 4), (None, 30), ("odd", 0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(compute_document_sizes(docs_df), weights_df, budget_share=0.7)
    plan_rows = plan_df.collect()

    assert_same_rows(
        [row[:3] for row in plan_rows],
        [(i, s, len(split_words(t))) for i, t, s in rows],
    )
    assert max(row.copies for row in plan_rows) == 3
    words_per_source = Counter()
    for doc in take_copies(docs_df, plan_df).collect():
        words_per_source[doc.source] += len(split_words(doc.text))
    assert words_per_source == Counter(
        {row.source: round(row.target) for row in plan_rows}
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_rows(
            plan_mix(compute_document_sizes(docs_df.repartition(5)), weights_df, 0.7),
            plan_rows,
        )


def test_preserves_texts_for_duplicate_ids_and_avoids_partition_skew(spark):
    rows = [(None, f"text {n}", "a") for n in range(50)] + [(None, "text 0", None)]
    rows += [(1, "same row", "a")] * 30_000
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    weights_df = table(spark, [("a", 30_050), (None, 1)], WEIGHTS_SCHEMA)
    mixed_df = take_copies(
        docs_df, plan_mix(compute_document_sizes(docs_df), weights_df)
    )
    actual_rows = mixed_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in actual_rows) == Counter(rows)
    assert max(Counter(row.task for row in actual_rows).values()) < 0.7 * len(rows)


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert take_copies(
        docs_df,
        plan_mix(compute_document_sizes(docs_df), table(spark, [], WEIGHTS_SCHEMA)),
    ).isEmpty()


def test_source_mix_meets_targets_on_sample_documents(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    mix_rows = source_mix(spark, sample_dir).collect()
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    assert {row.doc_id: row.size for row in mix_rows} == sizes
    weights = dict(
        zip(sorted({doc["source"] for doc in docs}), itertools.cycle([1, 2, 3]))
    )
    for source, weight in weights.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert source_rows[0].target == pytest.approx(
            sum(sizes.values()) * weight / sum(weights.values())
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.001
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
