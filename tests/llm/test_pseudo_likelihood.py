"""Tests for the masked language model's gradients, probabilities and held-out pseudo-perplexity."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.pseudo_likelihood import MaskedLanguageModel
from tallyhouse.llm.window_network import NetworkShape, WindowForwardPass
from tallyhouse.llm.words import ISOLATE_PUNCTUATION, Words
from tests.llm.corpus import documents, make_edge_case_documents
from tests.llm.gradients import assert_gradients
from tests.support import assert_same_rows

TOKEN_PATTERN = re.compile(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\x20\x09-\x0D]+")


def generate_sequential_text(seed):
    """Generate words by cycling through a 40-word vocabulary, with occasional random jumps."""
    rng = random.Random(seed)
    word_id = seed
    words = []
    for _ in range(400):
        word_id = (word_id + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        words.append(f"w{word_id}")
    return words


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, [(n, " ".join(generate_sequential_text(n))) for n in range(1000)]
    )
    return MaskedLanguageModel.fit(corpus, common_tokens=30)


def test_token_hashes_are_consistent_and_do_not_collide():
    texts = [text or "" for _, text in make_edge_case_documents()] + [
        "a" * 8,
        "a" * 9,
        "a" * 16,
        "a" * 17,
    ]
    texts += ["abcdefgh12345678ABCDEFGH", "abcdefghABCDEFGH12345678"]
    words = Words.of(pa.array(["unused", *texts])[1:], ISOLATE_PUNCTUATION)
    tokens = [TOKEN_PATTERN.findall(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, tokens))
    pairs = set(zip(sum(tokens, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({token for token, _ in pairs})
        == len({token_hash for _, token_hash in pairs})
    )


def test_context_windows_mask_target_token_and_respect_document_boundaries():
    windows = NetworkShape().windows(np.array([5, 6, 7, 8]), np.array([0, 3, 3, 4]))
    assert windows.tolist() == [[0, 0, 6, 7], [0, 5, 7, 0], [5, 6, 0, 0], [0, 0, 0, 0]]


def test_gradients():
    rng = np.random.default_rng(0)
    initial = NetworkShape(own_inputs=3, classes=5).initial(np.full(5, 0.2), seed=0)
    parameters = {
        name: rng.normal(size=values.shape) / 2 for name, values in initial.items()
    }
    windows = rng.integers(9, size=(50, 4))
    targets = rng.integers(5, size=50)
    assert_gradients(
        lambda perturbed: -WindowForwardPass(
            perturbed, windows, targets
        ).log_probabilities.mean(),
        parameters,
        WindowForwardPass(parameters, windows, targets).gradients(),
    )


def test_counts_all_tokens_and_probabilities_sum_to_one(spark, model):
    counts = Counter(word for n in range(1000) for word in generate_sequential_text(n))
    assert sorted(row["count"] for row in model.counts.collect()) == sorted(
        counts.values()
    )
    token_scores = model.score(
        documents(spark, enumerate([*counts, "unknown"]))
    ).collect()
    assert sum(math.exp(row.log_likelihood) for row in token_scores) == pytest.approx(
        1, abs=1e-4
    )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark, model):
    texts = [generate_sequential_text(n) for n in range(5000, 5010)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in texts]
    scores = model.score(documents(spark, enumerate(map(" ".join, texts + shuffled))))
    perplexities = [row.pseudo_perplexity for row in sorted(scores.collect())]
    assert max(perplexities[:10]) < 8 and min(perplexities[10:]) > 40


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    path = str(tmp_path / "model")
    docs = documents(spark, [(1, " ".join(generate_sequential_text(1))), (2, "new")])
    model.save(spark, path)
    assert_same_rows(
        MaskedLanguageModel.load(spark, path).score(docs), model.score(docs)
    )


def test_scores_edge_case_documents(spark):
    docs = documents(spark, make_edge_case_documents())
    scores = MaskedLanguageModel.fit(docs, common_tokens=100).score(docs).collect()
    expected = Counter(
        (doc_id, len(TOKEN_PATTERN.findall(text or "")))
        for doc_id, text in make_edge_case_documents()
    )
    assert Counter(row[:2] for row in scores) == expected
    for row in scores:
        assert (
            -math.inf < row.log_likelihood < 0
            if row.n_tokens
            else row[2:] == (0.0, None)
        )
    first, duplicate = (row.log_likelihood for row in scores if row.doc_id == -8)
    assert first == pytest.approx(duplicate)


def test_handles_empty_input(spark):
    untrained = MaskedLanguageModel.fit(documents(spark, []))
    assert untrained.score(documents(spark, [])).isEmpty()
    assert untrained.score(documents(spark, [(1, "any text")])).first().n_tokens == 2
