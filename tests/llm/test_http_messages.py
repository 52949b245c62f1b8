"""Tests for decoding archived HTTP responses. All responses, valid or malformed, are synthetic."""

from __future__ import annotations

import gzip
import zlib

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.http_messages import decode_body
from tallyhouse.llm.warc_format import encode_record
from tallyhouse.llm.warc_source import read_warc
from tests.support import assert_same_rows

PAGE = "<p>é\r\n0\r\n\r\n</p>".encode() * 40
GZIPPED_PAGE = gzip.compress(PAGE, mtime=0)


def build_response_head(*headers, status=200):
    return "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "\r\n"]).encode()


def encode_chunked(data):
    chunks = [data[start : start + 26] for start in range(0, len(data), 26)]
    return (
        b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


ENCODED_CASES = {
    "plain": (["X-Content-Encoding: gzip", "Content-Encoding: identity"], PAGE),
    "chunks": (["transfer-encoding: Chunked"], encode_chunked(PAGE)),
    "gzip in chunks": (
        ["Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        encode_chunked(GZIPPED_PAGE),
    ),
    "members": (
        ["Content-Encoding: x-gzip"],
        gzip.compress(PAGE[:9]) + gzip.compress(PAGE[9:]),
    ),
    "bare deflate": (["Content-Encoding: deflate"], zlib.compress(PAGE, wbits=-15)),
    "two codings": (["Content-Encoding: gzip,deflate"], zlib.compress(GZIPPED_PAGE)),
}
UNDECODABLE_CASES = {
    "unknown": (["Content-Encoding: br"], PAGE),
    "mislabelled": (["Content-Encoding: gzip"], PAGE),
    "cut gzip": (["Content-Encoding: gzip"], GZIPPED_PAGE[:-3]),
    "no last chunk": (["Transfer-Encoding: chunked"], encode_chunked(PAGE)[:-5]),
    "huge chunk": (["Transfer-Encoding: chunked"], b"F" * 40 + b"\r\nab\r\n0\r\n\r\n"),
}


@pytest.mark.parametrize("case", ENCODED_CASES)
def test_decodes_encodings_in_reverse_order(case):
    headers, payload = ENCODED_CASES[case]
    assert (
        decode_body(build_response_head(*headers), payload, max_bytes=len(PAGE)) == PAGE
    )
    assert decode_body(build_response_head(*headers), b"") == b""


@pytest.mark.parametrize("case", UNDECODABLE_CASES)
def test_undecodable_body_returns_none(case):
    headers, payload = UNDECODABLE_CASES[case]
    assert decode_body(build_response_head(*headers), payload) is None


def test_read_warc_decodes_bodies_and_keeps_decompression_bomb_record(spark, tmp_path):
    gzip_bomb = gzip.compress(bytes(1 << 20))
    warc_headers = {"Content-Type": "application/http; msgtype=response"}
    records = [
        encode_record(
            warc_headers, build_response_head("Content-Encoding: gzip") + GZIPPED_PAGE
        ),
        encode_record(
            warc_headers, build_response_head("Content-Encoding: gzip") + gzip_bomb
        ),
        encode_record(warc_headers, build_response_head(status=404) + b"gone"),
        encode_record({"Content-Type": "text/plain"}, b"note"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    predicate = ~col("http_status").eqNullSafe(404)
    columns = ["http_status", "payload", "body"]
    actual_df = read_warc(
        spark, str(tmp_path), predicate, columns, max_body_bytes=10_000
    )
    assert_same_rows(
        actual_df,
        [(200, GZIPPED_PAGE, PAGE), (200, gzip_bomb, None), (None, b"note", b"note")],
    )
