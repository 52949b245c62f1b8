"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a corpus-trained model.

Every token is predicted from its left and right context, and a document's score is the sum of
those log-probabilities. Tokens are words and runs of punctuation. The softmax is factored:

    P(token | window) = P(class | window) * P(token | class)

A network predicts the first factor over classes of tokens with similar frequency. The second comes
from exact token counts over the corpus. The most frequent tokens are shipped in the task closure,
while the long tail is looked up with a join, so the vocabulary size is unbounded.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.batches import (
    as_lists,
    lengths_to_offsets,
    offsets_to_run_ids,
    split_text_batches,
)
from tallyhouse.llm.learning import (
    Adam,
    ModelParameters,
    flatten_parameters,
    unflatten_parameters,
)
from tallyhouse.llm.saved_models import load_parts, save_model
from tallyhouse.llm.tables import select_id_and_text
from tallyhouse.llm.window_network import NetworkShape, WindowForwardPass
from tallyhouse.llm.words import ISOLATE_PUNCTUATION, Words
from tallyhouse.sources.parquet import set_aside

# Cumulative corpus fractions at which the per-task replicas are averaged. Replicas diverge fastest
# early in training, so the first rounds are short.
_AVERAGING_SCHEDULE = (0.04, 0.2, 1.0)
_TOKENS_PER_STEP = 2048
_LEARNING_RATE = 0.02
_COUNT_BATCH_BYTES = 32 << 20
_AVERAGING_GROUPS = 256


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent tokens. Per-token arrays have an extra entry at -1 for all other tokens."""

    tokens: pd.Index
    inputs: np.ndarray
    classes: np.ndarray
    log_share_in_class: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, limit: int, shape: NetworkShape) -> CommonTokens:
        """Bin the top tokens into classes of about equal mass; the last class holds all others."""
        total_count, min_count = _get_total_and_min_count(counts, limit)
        candidates = counts.where(col("count") >= min_count)
        top_tokens = candidates.orderBy(desc("count"), "token").limit(limit).toArrow()
        top_counts = top_tokens["count"].to_numpy()
        ranks = np.arange(len(top_tokens))
        rare_class = shape.classes - 1
        mass_bins = (
            (top_counts.cumsum() - top_counts) / max(top_counts.sum(), 1) * rare_class
        ).astype(np.int64)
        classes = np.append(np.minimum(ranks, mass_bins), rare_class)
        # Add a single pseudocount shared by all tokens not seen in the corpus.
        class_counts = np.bincount(
            classes,
            np.append(top_counts, total_count - top_counts.sum() + 1),
            shape.classes,
        )
        inputs = 1 + classes
        inputs[ranks[: shape.own_inputs]] = (
            1 + shape.classes + ranks[: shape.own_inputs]
        )
        log_probs = np.log(np.append(top_counts, 1) / class_counts[classes])
        tokens = pd.Index(top_tokens["token"].to_numpy())
        return cls(
            tokens, inputs.astype("i4"), classes.astype("i4"), log_probs, class_counts
        )


@dataclass(frozen=True)
class _NetworkState:
    """Model state sent to each task for training or scoring."""

    shape: NetworkShape
    common: CommonTokens
    parameters: ModelParameters

    def train(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train for one pass over a partition and yield its token count and updated parameters."""
        optimizer = Adam(self.parameters)
        rng = np.random.default_rng(0)
        token_count = 0
        for batch in split_text_batches(batches):
            _, _, ranks, windows = self._read(batch)
            targets = self.common.classes[ranks]
            for indices in _steps(rng.permutation(len(ranks))):
                forward_pass = WindowForwardPass(
                    optimizer.parameters,
                    windows.take(indices, axis=0),
                    targets[indices],
                )
                token_count += len(indices)
                optimizer.descend(
                    forward_pass.gradients(),
                    _LEARNING_RATE / (1 + token_count / 1e5) ** 0.5,
                )
        if token_count:
            yield pa.record_batch(
                {
                    "tokens": [token_count],
                    "flat": [flatten_parameters(optimizer.parameters)],
                }
            )

    def score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's ``rare`` tokens and its score assuming each of them has a count of 1."""
        for batch in split_text_batches(batches):
            offsets, tokens, ranks, windows = self._read(batch)
            targets = self.common.classes[ranks]
            scores = self.common.log_share_in_class[ranks]
            for step_windows, step_targets, step_scores in zip(
                *map(_steps, (windows, targets, scores))
            ):
                step_scores += WindowForwardPass(
                    self.parameters, step_windows, step_targets
                ).log_probabilities
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "score": np.bincount(
                    offsets_to_run_ids(offsets), scores, len(batch)
                ).astype(np.float64),
                "rare": as_lists(
                    lengths_to_offsets(ranks < 0)[offsets], tokens[ranks < 0]
                ),
            }
            yield pa.record_batch(columns)

    def _read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        offsets, tokens = _tokenize_batch(batch)
        ranks = self.common.tokens.get_indexer(tokens)
        return (
            offsets,
            tokens,
            ranks,
            self.shape.windows(self.common.inputs[ranks], offsets),
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network and a materialized ``counts(token, count)`` table of all hashed tokens."""

    network: _NetworkState
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        common_tokens: int = 262_144,
        epochs: int = 1,
        seed: int = 0,
    ) -> MaskedLanguageModel:
        """Count the tokens in ``docs`` and train on all of them for ``epochs`` epochs.

        Each task trains a replica of the network on its partition. Replicas are averaged, weighted
        by token count, so the result depends slightly on partitioning. ``common_tokens`` caps the
        vocabulary sent to each task. A corpus with no tokens produces an untrained model.
        """
        texts = select_id_and_text(docs)
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token long, count long"
        )
        counts = set_aside(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = CommonTokens.of(counts, common_tokens, shape)
        class_priors = (vocabulary.class_counts + 1e-3) / vocabulary.class_counts.sum()
        network = _NetworkState(shape, vocabulary, shape.initial(class_priors, seed))

        sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(2**20)) / 2**20
        for start, end in epochs * list(pairwise((0.0, *_AVERAGING_SCHEDULE))):
            round_texts = texts.where(
                (sample_key >= start) & (sample_key < end)
            ).select("text")
            replicas = round_texts.mapInArrow(
                network.train, "tokens long, flat array<float>"
            )
            if (flat_parameters := _average_parameters(replicas)) is not None:
                averaged_parameters = unflatten_parameters(
                    network.parameters, flat_parameters
                )
                network = dataclasses.replace(network, parameters=averaged_parameters)
        return cls(network, counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network and token counts to a new directory at ``path``."""
        parts = {
            "shape": vars(self.network.shape),
            "common": vars(self.network.common),
            "parameters": self.network.parameters,
        }
        save_model(spark, path, parts, counts=self.counts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MaskedLanguageModel:
        parts = load_parts(spark, path)
        vocabulary = CommonTokens(
            **parts["common"] | {"tokens": pd.Index(parts["common"]["tokens"])}
        )
        network = _NetworkState(
            NetworkShape(**parts["shape"]), vocabulary, parts["parameters"]
        )
        return cls(network, spark.read.parquet(f"{path}/counts"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, total ``log_likelihood`` and ``pseudo_perplexity``.

        There is one output row per input row, including duplicates and null ids, so empty input
        produces no rows. A null or tokenless text has a log-likelihood of 0 and a null perplexity.
        Tokens not seen in the corpus are given a count of 1. Other input columns are ignored.
        """
        schema = "doc_id long, n_tokens long, score double, rare array<long>"
        scored_docs = select_id_and_text(docs).mapInArrow(self.network.score, schema)
        partial_scores = set_aside(
            scored_docs.withColumn("row", monotonically_increasing_id())
        )
        # This join has no hot keys: rare tokens are less frequent than any common token.
        corrections = (
            partial_scores.select("row", explode("rare").alias("token"))
            .join(self.counts.where(col("count") > 1), "token")
            .groupBy("row")
            .agg(F.sum(log("count")).alias("correction"))
        )
        log_likelihood = col("score") + coalesce("correction", lit(0.0))
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(batch["text"], ISOLATE_PUNCTUATION)
    return words.offsets, words.hashes().view(np.int64)


def _steps(values: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, len(values), _TOKENS_PER_STEP)
    return (values[start : start + _TOKENS_PER_STEP] for start in starts)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
        tokens = np.concatenate(
            [_tokenize_batch(sub_batch)[1] for sub_batch in split_text_batches([batch])]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _get_total_and_min_count(counts: DataFrame, limit: int) -> tuple[int, int]:
    """Return the total token count and a power-of-two lower bound on the top ``limit`` counts."""
    log_bucket = floor(log2("count")).alias("level")
    histogram = counts.groupBy(log_bucket).agg(
        count("*").alias("tokens"), F.sum("count").alias("mass")
    )
    rows = sorted(histogram.collect(), reverse=True)
    cumulative_tokens = np.cumsum([row.tokens for row in rows])
    cutoff_level = next(
        (row.level for row, n in zip(rows, cumulative_tokens) if n >= limit), 0
    )
    return sum(row.mass for row in rows), 2**cutoff_level


def _average_parameters(replicas: DataFrame) -> np.ndarray | None:
    """Compute the token-weighted mean of the replicas in two stages so no task reads them all."""
    aggregations = (
        Summarizer.mean(col("flat"), col("tokens")).alias("flat"),
        F.sum("tokens").alias("tokens"),
    )
    group_means = (
        replicas.select(
            (spark_partition_id() % _AVERAGING_GROUPS).alias("group"),
            col("tokens").cast("double"),
            array_to_vector("flat").alias("flat"),
        )
        .groupBy("group")
        .agg(*aggregations)
    )
    rows = group_means.groupBy(lit("all")).agg(*aggregations).collect()
    return rows[0].flat.toArray() if rows else None
