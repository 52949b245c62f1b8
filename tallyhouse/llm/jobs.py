"""Jobs that run this package's operators on input tables. Each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.jobs.common import AS_OF
from tallyhouse.llm.archiving import build_page_records, resolve_revisits
from tallyhouse.llm.chat import (
    compute_audit_digests,
    format_conversations,
    text_to_parts,
)
from tallyhouse.llm.mixing import compute_document_sizes, plan_mix
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pseudo_likelihood import MaskedLanguageModel
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.quality_rules import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
)
from tallyhouse.llm.secret_scan import PATTERNS, scan_secrets
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.tables import load
from tallyhouse.llm.warc_source import read_warc, write_warc
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.plans.lineage import fresh_folder
from tallyhouse.sources.parquet import publish, set_aside

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and search for the ten nearest neighbours of every hundredth one."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return VectorIndex.build(embeddings).search(queries, k=10)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per known kind and the spans of all its secrets.

    ``base_sha256`` hashes the spans of known kinds; ``spans`` also includes high-entropy strings.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return concat_ws(",", entries)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and sampled word count."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_rotating_mix(load(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def plan_rotating_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix the size of ``docs``, weighting sources 1, 2, 3, 1, ... by name, nulls last."""
    sizes = compute_document_sizes(docs)
    sources = with_windows(
        sizes.select("source").distinct(), [], ["source"], place=row_number()
    )
    return plan_mix(sizes, sources.withColumn("weight", (col("place") - 1) % 3 + 1))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with its loss spans."""
    return _format_text_chats(load(spark, data_dir, "conversations"))


def audit_text_chats(messages: DataFrame) -> DataFrame:
    """Format ``messages(conv_id, turn, role, text)`` and compute audit digests of the output."""
    return compute_audit_digests(_format_text_chats(messages))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdicts under the base and current policies.

    Also writes the ``ledger`` and per-rule ``ablations`` to the shared directory.
    """
    output_dir = fresh_folder(spark, "quality-rules")
    ledger = build_ledger(load(spark, data_dir, "documents"), f"{output_dir}/ledger")
    publish(compute_rule_ablations(ledger), f"{output_dir}/ablations")
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each payload's size, digest and storage location."""
    archive_dir = fresh_folder(spark, "archives")
    write_warc(build_page_records(load(spark, data_dir, "pages"), AS_OF), archive_dir)

    is_page = col("record_type").isin("response", "revisit")
    reference_columns = ["record_type", "record_id", "refers_to"]
    records = read_warc(
        spark, archive_dir, is_page, [*reference_columns, "page_id", "payload"]
    )
    page_id = col("page_id").cast("long")
    payload_columns = {
        "stored_by": page_id,
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    summaries = records.withColumns({"page_id": page_id, **payload_columns}).drop(
        "payload"
    )
    return resolve_revisits(set_aside(summaries), list(payload_columns)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("stored_by")).alias("refers_to"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a masked language model on the corpus and score each document's pseudo-likelihood."""
    docs = load(spark, data_dir, "documents")
    return MaskedLanguageModel.fit(docs).score(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = load(spark, data_dir, "documents")
    classifier = fit_quality_classifier(docs, load(spark, data_dir, "labels"))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select("doc_id", _is_held_out(), "score", predicted)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train on 80% of the labels, holding out the rest to measure accuracy."""
    return QualityClassifier.fit(docs, labels.filter(~_is_held_out()))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return pack_with_checksums(load(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add a CRC-32 checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, window=1024, separator_id=0).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "occurrence",
        "ids",
    )


def _format_text_chats(messages: DataFrame) -> DataFrame:
    with_parts = messages.select(
        "conv_id", "turn", "role", text_to_parts(col("text")).alias("parts")
    )
    return format_conversations(with_parts)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


#: Jobs available through ``python -m tallyhouse.llm``, keyed by name.
JOBS = {
    job.__name__: job
    for job in (
        nearest_neighbours,
        secret_report,
        source_mix,
        formatted_chats,
        quality_rule_verdicts,
        simhash_groups,
        archive_round_trip,
        pseudo_likelihood_scores,
        quality_scores,
        packed_pieces,
    )
}
