"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tallyhouse.errors import OutputConflictError
from tallyhouse.llm import quality_classifier
from tallyhouse.llm.attention import AttentionForwardPass, fit_attention
from tallyhouse.llm.jobs import fit_quality_classifier, quality_scores
from tallyhouse.llm.passages import PASSAGE_WORDS
from tallyhouse.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
    split_words,
)
from tests.llm.gradients import assert_gradients
from tests.support import assert_same_rows, read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def get_spam_position(doc_id):
    return random.Random(doc_id).randrange(6)


def generate_synthetic_text(doc_id):
    """Generate a six-passage text, replacing one passage with spam if ``doc_id`` is even."""
    passages = [generate_prose(6 * doc_id + n, PASSAGE_WORDS) for n in range(6)]
    if doc_id % 2 == 0:
        passages[get_spam_position(doc_id)] = passages[0].upper().replace(" ", "!! ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(
        spark,
        [(n, generate_synthetic_text(n)) for n in range(200)]
        + make_edge_case_documents(),
    )
    labels = [(n, n % 2) for n in range(200)] + [
        (-1, 0),
        (-8, 1),
        (-8, 1),
        (5, None),
        (None, 1),
    ]
    return QualityClassifier.fit(
        docs, table(spark, labels, LABELS_SCHEMA), 150, 700, steps=300
    )


def test_gradients():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 12])
    instances = rng.normal(size=(12, 7))
    labels = np.r_[1.0, 0, 1]
    fitted = fit_attention(offsets, instances, labels, steps=3, seed=0)
    parameters = {name: values.astype(np.float64) for name, values in fitted.items()}

    def loss(perturbed):
        scores = AttentionForwardPass(perturbed, offsets, instances).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = AttentionForwardPass(parameters, offsets, instances).gradients(labels)
    assert_gradients(loss, parameters, gradients)


def test_attention_identifies_spam_passage_in_unseen_documents(spark, classifier):
    unseen = documents(
        spark, [(n, generate_synthetic_text(n)) for n in range(1000, 1060)]
    )
    for doc_id, score, attention in classifier.score(unseen).collect():
        assert round(score) == doc_id % 2
        assert doc_id % 2 or np.argmax(attention) == get_spam_position(doc_id)
    assert_same_rows(classifier.keep_good(unseen, 0.5), unseen.filter("doc_id % 2 = 1"))


def test_edge_case_scores_cover_full_text_and_are_independent_of_partitioning(
    spark, classifier
):
    docs = documents(spark, make_edge_case_documents())
    scored = classifier.score(docs).collect()
    assert len(scored) == len(make_edge_case_documents())
    for doc_id, score, attention in scored:
        n_words = len(split_words(dict(make_edge_case_documents())[doc_id]))
        assert len(attention) == max(-(-n_words // PASSAGE_WORDS), 1)
        assert 0 <= score <= 1 and sum(attention) == pytest.approx(1)
    assert_same_rows(classifier.score(docs.repartition(7)), scored)
    assert classifier.score(docs.limit(0)).isEmpty()


def test_save_and_load_preserves_scores_and_rejects_overwrite(
    spark, classifier, tmp_path
):
    path = str(tmp_path / "classifier")
    docs = documents(spark, make_edge_case_documents())
    classifier.save(spark, path)
    assert_same_rows(
        QualityClassifier.load(spark, path).score(docs), classifier.score(docs)
    )
    with pytest.raises(OutputConflictError):
        classifier.save(spark, path)


def test_training_sample_is_deduplicated_by_doc_id(spark, monkeypatch):
    training_labels = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_attention",
        lambda *args: training_labels.extend(args[2]),
    )
    docs = documents(spark, [(min(n, 3), generate_prose(n, 20)) for n in range(300)])
    QualityClassifier.fit(
        docs, table(spark, [(0, 0), (1, 0), (2, 1), (3, 1)], LABELS_SCHEMA)
    )
    assert sorted(training_labels) == [0, 0, 1, 1]


def test_held_out_labels_are_excluded_from_training(spark):
    docs = documents(spark, [(n, generate_synthetic_text(n)) for n in range(40)])
    labels = table(
        spark, [(n, n % 2) for n in range(40) if is_held_out(n)], LABELS_SCHEMA
    )
    scored = fit_quality_classifier(docs, labels).score(docs)
    assert scored.select("score").distinct().collect() == [(0.5,)]


def test_job_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    scored = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    for row in scored.values():
        assert row.held_out == is_held_out(row.doc_id) and row.predicted == (
            row.score >= 0.3
        )
    labels = [x for x in read_rows(sample_dir, "labels") if is_held_out(x["doc_id"])]
    assert sum(
        scored[x["doc_id"]].predicted == x["quality"] for x in labels
    ) >= 0.97 * len(labels)
