"""Parse archived HTTP responses, which crawlers store in wire format: chunked and compressed."""

from __future__ import annotations

import re
import zlib

#: A body that decompresses beyond this size is treated as a decompression bomb.
MAX_BODY_BYTES = 256 << 20

_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_CHUNK_LINE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
# zlib ``wbits`` values for auto-detected gzip or zlib framing, and for raw deflate.
_FRAMED = 32 + zlib.MAX_WBITS
_BARE = -zlib.MAX_WBITS


def parse_status_code(http_headers: bytes) -> int | None:
    status_match = _STATUS_LINE_PATTERN.match(http_headers)
    return status_match and int(status_match[1])


def decode_body(
    http_headers: bytes, payload: bytes, max_bytes: int = MAX_BODY_BYTES
) -> bytes | None:
    """Decode ``payload`` according to its Transfer-Encoding and Content-Encoding headers.

    Return the complete body, or ``None`` if an encoding is unknown, the data is corrupt or
    truncated, or it decompresses beyond ``max_bytes``. An empty payload, such as that of a
    revisit record, is returned unchanged.
    """
    encodings = [
        *_parse_encodings(http_headers, b"content"),
        *_parse_encodings(http_headers, b"transfer"),
    ]
    try:
        while encodings and payload:
            payload = _decode_payload(encodings.pop(), payload, max_bytes)
    except (ValueError, zlib.error):
        return None
    return payload


def _parse_encodings(http_headers: bytes, header_prefix: bytes) -> list[bytes]:
    values = re.findall(
        rb"\n" + header_prefix + rb"-encoding:([^\r\n]*)", http_headers.lower()
    )
    return b" ".join(values).replace(b",", b" ").split()


def _decode_payload(encoding: bytes, data: bytes, max_bytes: int) -> bytes:
    match encoding:
        case b"identity":
            return data
        case b"chunked":
            return _decode_chunked(data)
        case b"gzip" | b"x-gzip":
            return _decompress(data, _FRAMED, max_bytes)
        case b"deflate":
            # Many servers omit the zlib framing that the standard requires.
            has_zlib_header = (
                data[0] & 0x0F == zlib.DEFLATED and int.from_bytes(data[:2]) % 31 == 0
            )
            return _decompress(data, _FRAMED if has_zlib_header else _BARE, max_bytes)
    raise ValueError(f"unknown coding {encoding!r}")


def _decode_chunked(data: bytes) -> bytes:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_LINE_PATTERN.match(data, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        end = chunk_header.end() + size
        if data[end : end + 2] != b"\r\n":
            break
        chunks.append(data[chunk_header.end() : end])
        offset = end + 2
    raise ValueError("a chunk is damaged or missing")


def _decompress(data: bytes, wbits: int, max_bytes: int) -> bytes:
    """Decompress ``data``, which may contain multiple concatenated gzip members."""
    decompressed = bytearray()
    while data:
        decompressor = zlib.decompressobj(wbits)
        decompressed += decompressor.decompress(data, max_bytes + 1 - len(decompressed))
        if not decompressor.eof or len(decompressed) > max_bytes:
            raise ValueError("the compressed data is cut off or too large")
        data = decompressor.unused_data
    return bytes(decompressed)
