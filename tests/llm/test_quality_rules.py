"""Tests for the quality rule ledger (against a Python reference), policies and ablations."""

from __future__ import annotations

import dataclasses
import random
from collections import Counter

import pytest

from tallyhouse.llm.jobs import quality_rule_verdicts
from tallyhouse.llm.quality_rules import (
    CURRENT_POLICY,
    RULES,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    get_rule_mask,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, read_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_documents(spark):
    rng = random.Random(0)
    repetitive = [
        (n, "".join(rng.choices(["a ", "b\n", "# "], k=n))) for n in range(80)
    ]
    rows = make_edge_case_documents() + repetitive
    ledger = build_ledger(documents(spark, rows))
    assert_same_rows(
        ledger.select(BASE_COLUMNS), [compute_expected_metrics(*row) for row in rows]
    )


def test_each_rule_sets_its_own_bit(spark, tmp_path):
    clean_text = generate_prose(1, 60)
    # Synthetic texts, each designed to fail the corresponding rule.
    failing_texts = {
        "too_few_words": "Much too short.",
        "repeated_passages": f"{clean_text} {clean_text}",
        "symbol_heavy": clean_text.replace(" ", "# "),
        "shouting": clean_text.upper(),
        "broken_encoding": clean_text.replace("o", "�"),
        "repeated_lines": clean_text + "\nMenu." * 4,
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": clean_text.replace(" ", "-"),
        "digit_heavy": " ".join(map(str, range(1000, 1020))),
        "bullet_list": "\n".join(f"- {word}" for word in clean_text.split()),
        "trailing_ellipses": "\n".join(f"{word}..." for word in clean_text.split()),
        "unfinished_lines": clean_text.replace(".", ""),
    }
    docs = documents(
        spark, [(-1, clean_text), *enumerate(failing_texts[rule] for rule in RULES)]
    )
    ledger = build_ledger(docs, str(tmp_path / "ledger"))
    failures = dict(ledger.select("doc_id", "failures").collect())
    assert failures.pop(-1) == 0
    assert [bit for bit, mask in failures.items() if not mask >> bit & 1] == []


def test_ablations_match_policy_with_each_rule_removed(spark):
    rng = random.Random(1)
    masks = [
        get_rule_mask(rng.sample(list(RULES), rng.randint(0, 3))) for _ in range(500)
    ]
    ledger = table(spark, [(mask, 10) for mask in masks], "failures long, n_words long")

    def count_kept(excluded_rule=None):
        hard_mask = get_rule_mask(set(CURRENT_POLICY.hard) - {excluded_rule})
        soft_mask = get_rule_mask(set(CURRENT_POLICY.soft) - {excluded_rule})
        return sum(
            not mask & hard_mask and (mask & soft_mask).bit_count() <= 1
            for mask in masks
        )

    assert apply_policy(ledger).filter("kept").count() == count_kept()
    for row in compute_rule_ablations(ledger).collect():
        assert row.failed_docs == sum(bool(mask & row.bit) for mask in masks)
        assert (
            row.regained_docs
            == count_kept(row.rule) - count_kept()
            == row.regained_words / 10
        )
        assert row.implies == row.bit

    strict_policy = dataclasses.replace(CURRENT_POLICY, version=3, tolerance=0)
    reevaluated = apply_policy(apply_policy(ledger), strict_policy).filter(
        "kept and policy_version = 3"
    )
    assert reevaluated.count() == masks.count(0)


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    ledger = build_ledger(documents(spark, []))
    assert ledger.isEmpty() and compute_rule_ablations(ledger).isEmpty()
    with pytest.raises(ValueError):
        get_rule_mask(["no_such_rule"])


def test_job_verdicts_agree_with_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_rule_verdicts(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        row = verdicts[doc["doc_id"]]
        assert row[:6] == compute_expected_metrics(doc["doc_id"], doc["text"])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_rows(sample_dir, "labels")
    assert sum(verdicts[x["doc_id"]].kept == x["quality"] for x in labels) > 0.95 * len(
        labels
    )
