"""The ``warc`` data source: web archives as a table, one row per record.

The reader packs files into partitions by size. It parses a record's headers first, evaluates the
pushed-down predicates, and decodes the payload only if they match and the schema requires it.
Any path that PyArrow can open is supported: local, ``hdfs://``, ``s3://`` or ``gs://``.
"""

from __future__ import annotations

import io
import itertools
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.http_messages import MAX_BODY_BYTES, decode_body, parse_status_code
from tallyhouse.llm.warc_format import (
    CORRUPTION_ERRORS,
    HEADER_END,
    Headers,
    encode_record,
    encode_gzip_member,
    read_records,
)
from tallyhouse.sources.files import Folder

#: Headers with a dedicated column. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_headers": "binary",
    "payload": "binary",
    "file": "string",
}
#: Derived columns, computed only when requested.
DERIVED_TYPES = {"http_status": "int", "body": "binary"}

_COLUMN_TO_HEADER_KEY = {
    column: name.lower() for column, name in HEADER_COLUMNS.items()
} | {"content_length": "content-length"}
_BLOCK_COLUMNS = {"http_headers", "payload", *DERIVED_TYPES}
_NON_HEADER_COLUMNS = {"headers", "file", "damage", *_BLOCK_COLUMNS}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    max_body_bytes: int = MAX_BODY_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from an archive or a directory of archives.

    For HTTP records ``payload`` is the body after ``http_headers``; for others it is the block.
    Omit both from ``columns`` to read only headers. Any header can be selected in snake case, e.g.
    ``warc_ip_address``, and predicates on it are pushed down. As a side effect, this enables
    filter pushdown for the session.

    ``columns`` may also include ``http_status`` and ``body``, the payload after chunked, gzip and
    deflate decoding. A body that cannot be fully decoded within ``max_body_bytes`` is null; the
    record and its ``payload`` are still returned.

    An empty directory returns no rows. A corrupt archive fails the job unless ``columns`` includes
    ``damage``. In that case it yields the records before the corruption, plus one row with only
    ``file`` and the error message in ``damage``. ``where`` also applies to that row.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    types = COLUMN_TYPES | DERIVED_TYPES
    records = spark.read.load(
        Folder(spark, path).qualified_path(),
        "warc",
        ", ".join(f"{column} {types.get(column, 'string')}" for column in columns),
        partition_bytes=spark._jconf.filesMaxPartitionBytes(),
        min_partitions=spark.sparkContext.defaultParallelism,
        max_body_bytes=max_body_bytes,
    )
    # Spark caches one planned reader per load, so filters from one query on the result would leak
    # into the next. The inline generator blocks pushdown of any downstream filter.
    filtered = records if where is None else records.where(where)
    return filtered.select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append archives to the directory ``path``. Columns follow ``read_warc`` and are optional.

    Options are ``gzip_level`` (0 for uncompressed) and ``file_bytes``, the size at which a task
    rolls over to a new file. Files get their final names only after every task has succeeded.
    """
    _register_data_source(records.sparkSession)
    supported_columns = [column for column in records.columns if column in COLUMN_TYPES]
    out_dir = Folder(records.sparkSession, path).qualified_path()
    records.select(supported_columns).write.save(out_dir, "warc", "append", **options)


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(map(" ".join, COLUMN_TYPES.items()))

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partition_bytes", 128 << 20)),
            int(self.options.get("min_partitions", 1)),
            int(self.options.get("max_body_bytes", MAX_BODY_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(
            self.options["path"],
            int(self.options.get("gzip_level", 1)),
            int(self.options.get("file_bytes", 128 << 20)),
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
        max_body_bytes: int = MAX_BODY_BYTES,
    ):
        self.path = path
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.max_body_bytes = max_body_bytes
        self.predicates: list[Callable[[Headers], bool | None]] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        predicates = list(map(_build_header_predicate, filters))
        self.predicates.extend(filter(None, predicates))
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if predicate is None
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Pack whole files into partitions, largest first, since gzip is not splittable."""
        files = sorted(
            _list_archive_files(self.path), key=lambda file: (-file.size, file.path)
        )
        target_bytes = sum(file.size for file in files) / self.min_partitions
        groups, size = [[]], 0
        for file in files:
            if size and size + file.size > min(self.partition_bytes, target_bytes):
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in itertools.chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            size += len(row.get("payload", b"")) + len(row.get("body") or b"")
            if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        columns = set(self.schema.names)
        needs_block = not columns.isdisjoint(_BLOCK_COLUMNS)

        def matches(headers: Headers) -> bool:
            return all(predicate(headers) for predicate in self.predicates)

        with _resolve_filesystem(self.path)[0].open_input_file(path) as raw:
            file = io.BufferedReader(raw, _BUFFER_BYTES)
            try:
                for headers, block in read_records(
                    file, lambda h: needs_block and matches(h)
                ):
                    if block is not None or (not needs_block and matches(headers)):
                        yield _record_to_row(
                            headers, block, columns, self.max_body_bytes
                        ) | {"file": path}
            except CORRUPTION_ERRORS as error:
                if "damage" not in columns:
                    raise ValueError(f"{path}: {error}") from error
                if matches({}):
                    yield {"file": path, "damage": str(error)}


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages hidden files per task attempt, and renames those of successful attempts on commit."""

    path: str
    gzip_level: int
    file_bytes: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> _StagedFiles:
        filesystem, out_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(out_dir)
        records = (self._encode(row) for batch in batches for row in batch.to_pylist())
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}")
            with filesystem.open_output_stream(
                f"{out_dir}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                for record in itertools.chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, out_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(out_dir)
        for name in itertools.chain.from_iterable(
            message.names for message in messages
        ):
            filesystem.move(f"{out_dir}/_{name}", f"{out_dir}/{name}")

    def _encode(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        block = (row.get("http_headers") or b"") + (row.get("payload") or b"")
        record = encode_record(headers | dict(row.get("headers") or ()), block)
        return (
            encode_gzip_member(record, self.gzip_level) if self.gzip_level else record
        )


def _register_data_source(spark: SparkSession) -> None:
    """Set the active session and register the ``warc`` data source.

    Spark resolves Python data sources from the calling thread's active session, which is unset in
    a new thread.
    """
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _list_archive_files(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    depth = len(PurePosixPath(root).parts)
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file
        and entry.path.endswith((".warc", ".warc.gz"))
        and not any(part[0] in "_." for part in PurePosixPath(entry.path).parts[depth:])
    ]


def _column(headers: Headers, column: str) -> str | int | None:
    value = headers.get(
        _COLUMN_TO_HEADER_KEY.get(column) or column.lower().replace("_", "-")
    )
    return int(value) if value and column == "content_length" else value


def _record_to_row(
    headers: Headers, block: bytes | None, columns: set[str], max_body_bytes: int
) -> dict:
    row = {column: _column(headers, column) for column in columns - _NON_HEADER_COLUMNS}
    if "headers" in columns:
        row["headers"] = [
            item
            for item in headers.items()
            if item[0] not in _COLUMN_TO_HEADER_KEY.values()
        ]
    if block is not None:
        is_http = headers.get("content-type", "").startswith("application/http")
        offset = (
            block.index(HEADER_END) + len(HEADER_END)
            if is_http and HEADER_END in block
            else 0
        )
        http_headers = block[:offset]
        payload = block[offset:]
        row |= {"http_headers": http_headers or None, "payload": payload}
        if "http_status" in columns:
            row["http_status"] = parse_status_code(http_headers)
        if "body" in columns:
            row["body"] = decode_body(http_headers, payload, max_body_bytes)
    return row


def _build_header_predicate(
    condition: datasource.Filter,
) -> Callable[[Headers], bool | None] | None:
    """Convert a filter to a three-valued header predicate, or ``None`` if it is unsupported."""
    if isinstance(condition, datasource.Not):
        inner = _build_header_predicate(condition.child)
        return inner and (
            lambda headers: {True: False, False: True}.get(inner(headers))
        )
    column = condition.attribute[0]
    if column in _NON_HEADER_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        expects_null = isinstance(condition, datasource.IsNull)
        return lambda headers: (_column(headers, column) is None) == expects_null
    compare = _COMPARISONS.get(type(condition))

    def predicate(headers: Headers) -> bool | None:
        value = _column(headers, column)
        return None if value is None else compare(value, condition.value)

    return compare and predicate
