"""Encode and parse WARC records in uncompressed and gzipped files."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import quote

HEADER_END = b"\r\n\r\n"
#: Exceptions that indicate a corrupt archive rather than a disk or network failure.
CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)

Headers = dict[str, str]
Record = tuple[Headers, bytes | None]

# A gzip header with the WARC standard's "sl" extra field, which stores a member's compressed and
# uncompressed sizes. It lets a reader skip a record without decompressing it.
_GZIP_MAGIC = b"\x1f\x8b"
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + struct.calcsize(_MEMBER_SIZES_FORMAT)
_INFLATE_CHUNK_BYTES = 512

_LENGTH_MISMATCH_MESSAGE = "a WARC record does not end where its Content-Length says"
_LINE_BREAK = re.compile("[\r\n]")
_HEADER_CONTINUATION = re.compile(rb"\r\n[ \t]+")


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding line breaks in the rest."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = (_LINE_BREAK.sub(lambda match: quote(match[0]), field) for field in fields)
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), HEADER_END, block, HEADER_END])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record))
    member_bytes = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    sizes = struct.pack(_MEMBER_SIZES_FORMAT, member_bytes, len(record))
    return b"".join([_SIZED_MEMBER_PREFIX, sizes, compressed, trailer])


def read_records(
    file: io.BufferedReader, needs_block: Callable[[Headers], bool]
) -> Iterator[Record]:
    """Yield each record's headers, keyed by lowercase name, and its block if ``needs_block`` holds.

    Other blocks are skipped with a seek or left compressed, except in gzip files without member
    sizes, where they must be decompressed. A corrupt or truncated record raises an error.
    """
    while (prefix := file.read(_MEMBER_HEADER_BYTES)).startswith(_SIZED_MEMBER_PREFIX):
        size, _ = struct.unpack_from(
            _MEMBER_SIZES_FORMAT, prefix, len(_SIZED_MEMBER_PREFIX)
        )
        yield _read_member(
            prefix + _read_exactly(file, size - len(prefix)), needs_block
        )

    file.seek(-len(prefix), io.SEEK_CUR)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_GZIP_MAGIC)
        else file
    )
    while lines := list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")):
        headers = _parse_headers(b"\r\n".join(lines))
        block = None
        if needs_block(headers):
            block = stream.read(int(headers["content-length"]))
        else:
            stream.seek(int(headers["content-length"]), io.SEEK_CUR)
        if stream.read(len(HEADER_END)) != HEADER_END:
            raise ValueError(_LENGTH_MISMATCH_MESSAGE)
        yield headers, block
    if any(line.strip() for line in stream):
        raise ValueError("a WARC file has stray blank lines between its records")


def _read_member(member: bytes, needs_block: Callable[[Headers], bool]) -> Record:
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    prefix = decompressor.decompress(member, _INFLATE_CHUNK_BYTES)
    while HEADER_END not in prefix and decompressor.unconsumed_tail:
        prefix += decompressor.decompress(decompressor.unconsumed_tail, len(prefix))
    raw_headers, _, block = prefix.partition(HEADER_END)
    headers = _parse_headers(raw_headers)
    if not needs_block(headers):
        return headers, None
    block += decompressor.decompress(decompressor.unconsumed_tail)
    length = int(headers["content-length"])
    if not decompressor.eof or block[length:] != HEADER_END:
        raise ValueError(_LENGTH_MISMATCH_MESSAGE)
    return headers, block[:length]


def _parse_headers(data: bytes) -> Headers:
    version, *lines = (
        _HEADER_CONTINUATION.sub(b" ", data).decode(errors="replace").split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the header of a WARC record: {data[:60]!r}")
    return headers


def _read_exactly(file: io.BufferedReader, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise ValueError("a WARC file ends inside a record")
    return data
