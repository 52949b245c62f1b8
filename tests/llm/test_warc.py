"""Tests for the WARC source and sink. All pages and archives are synthetic."""

from __future__ import annotations

import gzip
import io
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyhouse.jobs.catalog import load_equivalent_sql
from tallyhouse.llm.archiving import build_page_records, resolve_revisits
from tallyhouse.llm.jobs import archive_round_trip
from tallyhouse.llm.warc_format import encode_record, encode_gzip_member, read_records
from tallyhouse.llm.warc_source import WarcReader, read_warc, write_warc
from tests.llm.corpus import with_conflicting_columns, generate_prose, table
from tests.support import assert_same_rows, run_sql, utc, write_tables

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
PAGES = [
    (1, "http://a.example/", None),
    (2, None, ""),
    (4, "http://a.example/x\r\nWARC-Type: evil", WARC_LIKE_PAYLOAD),
    (3, "http://b.example/😀", WARC_LIKE_PAYLOAD),
    (5, "http://b.example/long", generate_prose(0, 30_000)),
    *((n, "http://c.example/", "x" * 99) for n in (6, 7)),
    *((n, "http://c.example/", "é" * 50) for n in range(8, 60)),
]
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "sized members": lambda records: b"".join(
        encode_gzip_member(record, 6) for record in records
    ),
    "bare members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def read_response_blocks(data):
    file = io.BufferedReader(io.BytesIO(data))
    return [
        block for _, block in read_records(file, lambda h: h["warc-type"] == "response")
    ]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_skips_filtered_blocks_and_rejects_truncated_files(packing):
    blocks = {
        "request": random.Random(0).randbytes(9000),
        "response": WARC_LIKE_PAYLOAD.encode(),
        "x": b"",
    }
    records = [
        encode_record({"WARC-Type": t, "Note": "n" * 3000}, b)
        for t, b in blocks.items()
    ]
    data = ARCHIVE_ENCODERS[packing](records)
    assert read_response_blocks(data) == [None, blocks["response"], None]
    with pytest.raises((ValueError, EOFError)):
        read_response_blocks(data[:-10])


def test_skipped_payload_is_not_decompressed():
    request_member = encode_gzip_member(
        encode_record({"WARC-Type": "request"}, bytes(50_000)), 0
    )
    corrupt_member = request_member[:-20_000] + b"\xff" * 20_000
    response_member = encode_gzip_member(
        encode_record({"WARC-Type": "response"}, b"ok"), 6
    )
    assert read_response_blocks(corrupt_member + response_member) == [None, b"ok"]


def test_rejects_gzip_member_shorter_than_content_length():
    record = encode_record({"WARC-Type": "response"}, b"a whole payload")
    with pytest.raises(ValueError, match="Content-Length"):
        read_response_blocks(encode_gzip_member(record[:-9], 6))


def test_arbitrary_header_columns_support_predicate_pushdown(spark, tmp_path):
    addresses = ["192.0.2.1", "198.51.100.7", None]
    records = [
        encode_record({"WARC-IP-Address": a}, bytes([n]))
        for n, a in enumerate(addresses)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    predicate = col("warc_ip_address").startswith("198.")
    filtered_df = read_warc(
        spark, str(tmp_path), predicate, ["warc_ip_address", "payload"]
    )
    assert "Filter " not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(filtered_df, [("198.51.100.7", b"\x01")])


def test_corrupt_archives_raise_unless_damage_column_is_selected(spark, tmp_path):
    blocks = [b"whole", random.Random(0).randbytes(400_000)]
    records = [encode_record({"WARC-Type": "response"}, block) for block in blocks]
    for index, encode_archive in enumerate(ARCHIVE_ENCODERS.values()):
        (tmp_path / f"{index}.warc").write_bytes(encode_archive(records)[:-100])
    result_df = read_warc(spark, str(tmp_path), columns=["file", "payload", "damage"])
    assert_same_rows(
        result_df.select("file", "payload", col("damage").isNotNull()),
        [
            (str(f), *row)
            for f in tmp_path.iterdir()
            for row in [(b"whole", False), (None, True)]
        ],
    )
    with pytest.raises(PythonException, match=r"\d\.warc: "):
        read_warc(spark, str(tmp_path)).collect()


def test_round_trip_in_thread_without_active_session(spark, tmp_path):
    def run_round_trip():
        spark._jvm.SparkSession.clearActiveSession()
        write_warc(records_df, str(tmp_path))
        spark._jvm.SparkSession.clearActiveSession()
        return read_warc(spark, str(tmp_path), columns=records_df.columns).collect()

    records_df = table(
        spark, [("resource", b"text")], "record_type string, payload binary"
    )
    with ThreadPoolExecutor(1) as pool:
        assert pool.submit(run_round_trip).result() == records_df.collect()


def test_packs_files_into_partitions_and_ignores_hidden_files(spark, tmp_path):
    sizes = {"a.warc": 900, "b.warc.gz": 60, "c.warc": 30, "_d.warc": 9, "e.txt": 9}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(str(tmp_path), StructType.fromDDL("file string"), 100, 1)
    partitions = [
        [path.rpartition("/")[2] for path in part.value] for part in reader.partitions()
    ]
    assert partitions == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_edge_case_pages_round_trip_with_predicate_pushdown(spark, tmp_path):
    rows = [*PAGES, PAGES[3], (None, "http://d.example/", WARC_LIKE_PAYLOAD)]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    write_warc(
        build_page_records(pages_df, utc(2026, 1, 1)),
        str(tmp_path),
        file_bytes=4000,
        gzip_level=0,
    )
    assert len(list(tmp_path.glob("*.warc"))) > 4

    records_df = spark.createDataFrame(read_warc(spark, str(tmp_path)).toArrow())
    assert (
        records_df.filter("record_type = 'revisit' and length(payload) = 0").count()
        == 53
    )
    resolved_df = resolve_revisits(records_df, ["payload"])
    result_df = resolved_df.select(col("headers")["page-id"].cast("long"), "payload")
    assert_same_rows(
        result_df, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )

    predicate = expr(
        "record_type in ('response', 'x') and not target_uri like 'http://a%' and refers_to is null"
        " and content_length < 1000"
    )
    columns = ["record_type", "target_uri", "refers_to", "content_length"]
    filtered_df = read_warc(spark, str(tmp_path), predicate, columns)
    assert "Filter " not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert filtered_df.filter("target_uri = 'http://c.example/'").count() == 3
    assert_same_rows(filtered_df, records_df.filter(predicate).select(columns))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_archive_round_trip_matches_equivalent_sql(spark, as_if_large, tmp_path, pages):
    data_dir = write_tables(
        tmp_path, pages=[dict(zip(("page_id", "url", "html"), p)) for p in pages]
    )
    columns, expected = run_sql(load_equivalent_sql(archive_round_trip), data_dir)
    result_df = archive_round_trip(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
