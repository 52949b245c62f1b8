"""End-to-end pipeline tests on synthetic data with low-quality text, duplicates and credentials."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.llm.test_packing import validate_and_group_sequences
from tests.support import write_tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_texts = {n: generate_prose(n, 60 + n) for n in range(150)}
    low_quality_texts = {
        n: generate_prose(n, 80).upper().replace(" ", "!! ") for n in range(150, 200)
    }
    text_with_secret = (
        f"{generate_prose(300, 200)} password=hunter2hunter2 {generate_prose(301, 200)}"
    )
    texts = (
        clean_texts
        | low_quality_texts
        | {
            200: clean_texts[3],
            201: clean_texts[3].replace(" ", "  ", 1),
            202: text_with_secret,
        }
    )
    rows = [
        dict(zip(COLUMNS, (n, t, "xx", f"s{n % 3}", len(t)))) for n, t in texts.items()
    ]
    input_dir = write_tables(tmp_path, documents=rows)
    labels = {
        "doc_id": range(0, 200, 2),
        "quality": [int(n in clean_texts) for n in range(0, 200, 2)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    run_dir = tmp_path / "run"
    monkeypatch.setattr(
        corpus_pipeline, "fresh_folder", lambda spark, label: str(run_dir)
    )
    packed = corpus_pipeline.run(spark, input_dir).collect()
    filtered, deduplicated, redacted, mixed = (
        pq.read_table(run_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert all(
        list(stage_rows[0]) == COLUMNS
        for stage_rows in (filtered, deduplicated, redacted, mixed)
    )
    assert sorted(doc["doc_id"] for doc in filtered) == [*clean_texts, 200, 201, 202]
    assert sorted(doc["doc_id"] for doc in deduplicated) == [*clean_texts, 202]
    expected_texts = clean_texts | {
        202: text_with_secret.replace("password=hunter2hunter2", "[SECRET]")
    }
    assert {doc["doc_id"]: doc["text"] for doc in redacted} == expected_texts
    assert all(doc["n_chars"] == len(doc["text"]) for doc in redacted)
    words_per_source = Counter(
        doc["source"] for doc in mixed for _ in split_words(doc["text"])
    )
    total_words = sum(len(split_words(text)) for text in expected_texts.values())
    assert all(
        abs(words_per_source[f"s{n}"] - total_words * (n + 1) / 6) <= 30
        for n in range(3)
    )
    validate_and_group_sequences(
        packed, [(doc["doc_id"], expected_texts[doc["doc_id"]]) for doc in mixed], 1024
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, rows
):
    null_labels = pa.table({"doc_id": [1], "quality": pa.array([None], pa.int32())})
    pq.write_table(null_labels, tmp_path / "labels.parquet")
    docs_df = documents(spark, rows)
    *stage_dfs, packed_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        Counter(df.collect()) for df in stage_dfs
    )
    assert filtered == redacted == mixed == Counter(docs_df.collect())
    assert deduplicated == Counter(
        doc for doc in filtered if doc.doc_id not in (-1, -2)
    )
    validate_and_group_sequences(packed_df.collect(), rows, 1024)
