"""Document quality classification using attention-based multiple-instance learning.

A document is a bag of passages. Executors encode every passage; a small gated-attention network
learns from document labels which passages matter, and scores their weighted representation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tallyhouse.llm.attention import AttentionForwardPass, fit_attention
from tallyhouse.llm.batches import (
    as_blobs,
    as_lists,
    take_from_blobs,
    split_text_batches,
)
from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.llm.learning import ModelParameters
from tallyhouse.llm.passages import FEATURE_COUNT, encode_passages
from tallyhouse.llm.saved_models import load_parts, save_model
from tallyhouse.llm.tables import select_id_and_text, seeded_sample
from tallyhouse.operators.windows import first_per_group
from tallyhouse.sources.parquet import set_aside


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted network with a few thousand parameters. Scores depend only on the document text."""

    parameters: ModelParameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_passages: int = 60_000,
        steps: int = 2_000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on ``labels(doc_id, quality)``, where 1 is high quality and 0 is low quality.

        The training set is a seeded sample of whole labelled documents, bounded by both
        ``max_documents`` and ``max_passages``. Null labels and ids are dropped. Multiple labels
        for an id are averaged, and multiple texts are deduplicated to the first in sort order.
        With no labels, every text scores 0.5.
        """
        texts = select_id_and_text(docs)
        doc_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").cast("float").alias("label"))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(
            seeded_sample(doc_labels, "doc_id", max_documents, seed)
        )
        sample_key = xxhash64(lit(seed), "doc_id", "text").alias("draw")
        bags = set_aside(
            first_per_group(texts.join(sampled_labels, "doc_id"), ["doc_id"], ["text"])
            .select(sample_key, "label", "text")
            .mapInArrow(
                _encode_bags, "draw long, label float, passages long, features binary"
            )
        )
        sample = _limit_to_passage_budget(bags, max_passages).toArrow()
        order = np.argsort(sample["draw"].to_numpy(), kind="stable")
        offsets, features = take_from_blobs(sample["features"], order, np.float16)
        instances = features.reshape(-1, FEATURE_COUNT)
        targets = sample["label"].to_numpy()[order]
        return cls(
            fit_attention(offsets // FEATURE_COUNT, instances, targets, steps, seed)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory at ``path``."""
        save_model(spark, path, {"attention": self.parameters})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        return cls(load_parts(spark, path)["attention"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and per-passage ``attention`` weights.

        There is one output row per input row, including duplicates and null ids, so empty input
        produces no rows. A null text is scored as an empty string. Other input columns are ignored.
        """
        scored_docs = select_id_and_text(docs).select(
            "doc_id", self._assess(col("text")).alias("result")
        )
        return scored_docs.select("doc_id", "result.*")

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` scoring at least ``threshold``, unchanged, with no shuffle."""
        return docs.filter(self._assess(null_to_empty("text")).score >= threshold)

    def _assess(self, text: Column) -> Column:
        parameters = self.parameters

        @arrow_udf("score double, attention array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            results = []
            for batch in split_text_batches([pa.record_batch({"text": texts})]):
                offsets, features = encode_passages(batch["text"])
                forward_pass = AttentionForwardPass(
                    parameters, offsets, features.astype(np.float64)
                )
                fields = [
                    forward_pass.scores,
                    as_lists(offsets, forward_pass.weights.ravel()),
                ]
                results.append(
                    pa.StructArray.from_arrays(fields, ["score", "attention"])
                )
            return pa.concat_arrays(results)

        return score_texts(text)


def _encode_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        offsets, features = encode_passages(batch["text"])
        blobs = as_blobs(offsets * FEATURE_COUNT, features.astype(np.float16).ravel())
        labelled_batch = batch.drop_columns("text").append_column(
            "passages", pa.array(np.diff(offsets))
        )
        yield labelled_batch.append_column("features", blobs)


def _limit_to_passage_budget(bags: DataFrame, max_passages: int) -> DataFrame:
    """Drop oversized bags, then keep bags in ``draw`` order up to ``max_passages`` total passages."""
    eligible_bags = bags.filter(col("passages") <= max_passages)
    bag_sizes = eligible_bags.select("draw", "passages").toArrow().sort_by("draw")
    over_budget_keys = bag_sizes["draw"].to_numpy()[
        bag_sizes["passages"].to_numpy().cumsum() > max_passages
    ]
    return (
        eligible_bags.filter(col("draw") < int(over_budget_keys[0]))
        if len(over_budget_keys)
        else eligible_bags
    )
