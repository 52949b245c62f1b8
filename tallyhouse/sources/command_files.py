"""Read and write the append-only command files (AOF) of a key-value store.

Each command is a RESP array: ``*``, the element count and CRLF. Each element follows as a bulk
string: ``$``, its length in bytes, CRLF, the payload and CRLF.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    get,
    left,
    length,
    octet_length,
    size,
    transform,
    upper,
    when,
)

from tallyhouse.operators.python_rows import map_rows
from tallyhouse.sources.files import Folder

_CRLF = "\r\n"
_COUNT_PATTERN = re.compile(rb"\*0*([1-9][0-9]{0,17})\r\n")
_LENGTH_PATTERN = re.compile(rb"\$0*([0-9]{1,18})\r\n")


def parse_command_files(files: DataFrame) -> DataFrame:
    """Parse files into rows of ``command_no``, ``offset``, ``cmd``, ``cache_key`` and ``args``.

    Parsing stops at a file's first truncated or malformed command, which produces a final row
    with ``is_damaged`` set and only its command number and byte offset.
    """

    def parse(file_rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        for file_id, body in file_rows:
            for command_no, (offset, strings) in enumerate(
                _split_commands(body), start=1
            ):
                yield file_id, command_no, offset, strings

    commands = map_rows(
        files.select("file_id", col("body").cast("binary")),
        parse,
        "file_id bigint, command_no int, offset bigint, strings array<string>",
    )
    strings = col("strings")
    return commands.select(
        "file_id",
        "command_no",
        "offset",
        upper(get(strings, 0)).alias("cmd"),
        get(strings, 1).alias("cache_key"),
        F.slice(strings, 3, size(strings)).alias("args"),
        strings.isNull().alias("is_damaged"),
    )


def encode_chunk(
    cmd: Column, key: Column, arg_count: Column, chunk_index: Column, args: Column
) -> Column:
    """Encode one chunk of a command's arguments, prepending the command header to chunk 0."""

    def encode_bulk_string(text: Column) -> Column:
        return format_string(f"$%d{_CRLF}%s{_CRLF}", octet_length(text), text)

    header = concat(
        format_string(f"*%d{_CRLF}", arg_count + 2),
        encode_bulk_string(cmd),
        encode_bulk_string(key),
    )
    return concat_ws(
        "", when(chunk_index == 0, header), transform(args, encode_bulk_string)
    )


def publish_command_files(encoded: DataFrame, path: str) -> None:
    """Write a single column of encoded commands as one file per partition, in row order."""
    target = Folder(encoded.sparkSession, path)
    if not target.exists():
        text = col(encoded.columns[0])
        unterminated = encoded.select(left(text, length(text) - len(_CRLF)))
        staging_path = target.staging_path()
        unterminated.write.text(staging_path, lineSep=_CRLF)
        target.take_over(staging_path)


def _split_commands(body: bytes) -> Iterator[tuple[int, list[str] | None]]:
    """Yield ``(offset, strings)`` per command, stopping with ``(offset, None)`` on corrupt data."""
    offset = 0
    while offset < len(body):
        strings, end = _read_command(body, offset)
        yield offset, strings
        offset = end


def _read_command(body: bytes, offset: int) -> tuple[list[str] | None, int]:
    parse_failure = None, len(body)
    if (count_match := _COUNT_PATTERN.match(body, offset)) is None:
        return parse_failure
    strings, offset = [], count_match.end()
    for _ in range(int(count_match[1])):
        if (length_match := _LENGTH_PATTERN.match(body, offset)) is None:
            return parse_failure
        end = length_match.end() + int(length_match[1])
        if not body.startswith(b"\r\n", end):
            return parse_failure
        strings.append(body[length_match.end() : end].decode(errors="backslashreplace"))
        offset = end + 2
    return strings, offset
