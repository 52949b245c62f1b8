"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its output is written as Parquet to shared
storage and read back as the next stage's input, so losing an executor only recomputes part of one
stage.

All stages treat null text as empty, never truncate input text, and return an empty table for empty
input. A null id or source is treated as a regular value, and ties are broken by the smaller id.
Extra columns pass through unchanged until packing, which ignores them. Duplicate rows are
classified identically; near-deduplication keeps one of them, and packing includes every copy
produced by mixing. Rows with the same id but different text are distinct documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.jobs import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    pack_with_checksums,
    plan_rotating_mix,
)
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import load, take_copies
from tallyhouse.plans.lineage import fresh_folder
from tallyhouse.sources.parquet import publish


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    classifier = fit_quality_classifier(docs, load(spark, sf_dir, "labels"))
    return classifier.keep_good(docs, QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder. No documents are dropped, and clean ones are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return take_copies(docs, plan_rotating_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 1024-token sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("secret_scans", blank_out_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    output_dir = fresh_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
