"""Test bulk files, command files and document collections against pure-Python references."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.documents.evolution import EvolvingCollection
from tallyhouse.documents.store import DocumentStore
from tallyhouse.errors import SchemaChangeError
from tallyhouse.jobs.documents import ingest
from tallyhouse.jobs.keyvalue.files import ingest_command_files
from tests.awkward_tables import encode_command
from tests.support import assert_same_rows, read_rows, collect_rows, utc


def read_sorted_files(data_dir, kind):
    files = [row for row in read_rows(data_dir, "raw_files") if row["kind"] == kind]
    return sorted(files, key=lambda row: (row["received_at"], row["file_id"]))


def parse_json_object(line):
    try:
        value = json.loads(line, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_line_pairs(data_dir):
    """Yield (file, line number, action, document line) tuples in write order."""
    for file in read_sorted_files(data_dir, "bulk"):
        lines = file["body"].removesuffix("\n").split("\n")
        for line_no in range(2, len(lines) + 1, 2):
            yield file, line_no, parse_json_object(lines[line_no - 2]), lines[
                line_no - 1
            ]


def documents(data_dir):
    return [
        (file["file_id"], line_no, parse_json_object(line))
        for file, line_no, _, line in read_line_pairs(data_dir)
    ]


def is_text(value):
    return type(value) is str


def is_int32(value):
    return type(value) is int and -(2**31) <= value < 2**31


REVIEW_TYPES = {"user": is_text, "comment": is_text, "rating": is_int32}
PRODUCT_TYPES = dict.fromkeys(
    ["product_id", "name", "description", "category"], is_text
) | {
    "price": lambda value: type(value) in (int, Decimal) and abs(value) < 10**9,
    "stock_count": is_int32,
    "created_at": lambda value: type(value) in (str, int, Decimal),
    "reviews": lambda value: type(value) is list
    and all(isinstance(r, dict | None) for r in value),
}


def get_expected_strict_outcome(document):
    if document is None:
        return "malformed", None, None, None
    reviews = document["reviews"] if isinstance(document.get("reviews"), list) else []
    field_checks = [
        (PRODUCT_TYPES.get(name), value) for name, value in document.items()
    ]
    for review in (review for review in reviews if isinstance(review, dict)):
        field_checks += [
            (REVIEW_TYPES.get(name), value) for name, value in review.items()
        ]
    if any(validator is None for validator, _ in field_checks):
        return "unknown_field", None, None, None
    if not all(value is None or validator(value) for validator, value in field_checks):
        return "wrong_type", None, None, None
    price = document.get("price")
    rounded_price = (
        None
        if price is None
        else Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    return "accepted", document.get("product_id"), rounded_price, len(reviews)


def test_strict_ingest_matches_reference(spark, data_dir):
    expected = [
        (file_id, line_no, *get_expected_strict_outcome(doc))
        for file_id, line_no, doc in documents(data_dir)
    ]
    assert len({row[2] for row in expected}) == 4
    assert_same_rows(ingest.strict_ingest_documents(spark, data_dir), expected)


def infer_path_types(value, path=()):
    if isinstance(value, dict):
        return {
            field
            for name, v in value.items()
            for field in infer_path_types(v, (*path, name))
        }
    if isinstance(value, list):
        return {field for element in value for field in infer_path_types(element, path)}
    if isinstance(value, str):
        return {
            (".".join(path), "date" if re.match(r"\d{4}-\d\d-\d\d", value) else "text")
        }
    type_names = {bool: "boolean", int: "long", Decimal: "float"}
    return set() if value is None else {(".".join(path), type_names[type(value)])}


def test_field_inference_matches_reference(spark, data_dir):
    doc_counts = Counter(
        field for _, _, doc in documents(data_dir) for field in infer_path_types(doc)
    )
    type_counts = Counter(path for path, _ in doc_counts)
    expected = [
        (path, type_name, count, type_counts[path] > 1)
        for (path, type_name), count in doc_counts.items()
    ]
    assert_same_rows(ingest.infer_document_fields(spark, data_dir), expected)


def parse_date(value):
    if value is None:
        return "missing", None
    text = str(value)
    if re.fullmatch(r"\d{1,14}", text):
        return "epoch_millis", utc(1970, 1, 1) + timedelta(milliseconds=int(text))
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text
        ):
            timestamp = datetime.fromisoformat(text)
            return "iso", timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text):
            return "datetime", datetime.fromisoformat(text + "Z")
        if re.fullmatch(r"\d{4}-\d\d?-\d\d?", text):
            return "date", utc(*map(int, text.split("-")))
    except ValueError:
        pass
    return "invalid", None


def test_date_normalization_matches_reference(spark, data_dir):
    expected = [
        (file_id, line_no, *parse_date(document.get("created_at")))
        for file_id, line_no, document in documents(data_dir)
        if document is not None
    ]
    assert_same_rows(ingest.normalize_document_dates(spark, data_dir), expected)


def test_compaction_keeps_exactly_the_live_documents(spark, data_dir):
    stored_counts, live_docs = Counter(), {}
    for file, line_no, action, line in read_line_pairs(data_dir):
        if (
            action
            and isinstance(action.get("index"), dict)
            and parse_json_object(line) is not None
        ):
            metadata = {
                key: value for key, value in action["index"].items() if is_text(value)
            }
            dataset = metadata.get("_index", file["dataset"])
            stored_counts[dataset] += 1
            live_docs.setdefault(dataset, {})[
                metadata.get("_id", (file["file_id"], line_no))
            ] = line
    live_bytes = {
        name: len("".join(docs.values()).encode()) for name, docs in live_docs.items()
    }
    expected = [
        (
            name,
            stored_counts[name],
            stored_counts[name] - len(docs),
            len(docs),
            live_bytes[name],
        )
        for name, docs in live_docs.items()
    ]
    report = collect_rows(ingest.compact_document_store(spark, data_dir))
    assert_same_rows([row[:5] for row in report], expected)
    assert all(
        1 == files_after <= files_before for *_, files_before, files_after in report
    )


def test_bulk_ingest_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic input: a valid pair, a pair with a truncated document and an unpaired action.
    lines = ['{"index":{"_id":"p"}}', '{"n":1}', '{"index":{}}', '{"n', '{"index":{}}']
    (landing_dir / "a.ndjson").write_text("\n".join(lines))

    def run_ingest():
        return ingest.bulk_ingest_documents(
            spark, "unused", folder=str(landing_dir), out_dir=str(tmp_path)
        ).drop("file_id")

    for _ in range(2):
        assert_same_rows(run_ingest(), [("catalog", "p", 1, '{"n":1}')])
    quarantine_df = DocumentStore(spark, str(tmp_path / "requests")).quarantine()
    errors_df = quarantine_df.select("line_no", "problem")
    assert_same_rows(errors_df, [(4, "bad_document"), (5, "unpaired_action")])

    (landing_dir / "b.ndjson").write_text('{"index":{"_id":"p"}}\n{"m":2}\n')
    assert_same_rows(run_ingest(), [("catalog", "p", 2, '{"m":2}')])


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, tmp_path):
    collection = EvolvingCollection(spark, str(tmp_path / "products"))
    collection.append(1, spark.createDataFrame([("a",)], "name string"))
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    collection.append(2, spark.createDataFrame([("b", 5)], "name string, stock bigint"))
    with pytest.raises(SchemaChangeError, match="stock"):
        collection.append(3, spark.createDataFrame([("many",)], "stock string"))

    merged_df = collection.read().select("schema_version", "name", "stock")
    assert_same_rows(merged_df, [(1, "a", None), (2, "b", 5)])
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}


def read_header(stream, prefix):
    return int(re.fullmatch(re.escape(prefix) + rb"(\d+)\r\n", stream.readline())[1])


def read_commands(body):
    """Return a file's complete commands and the byte offset just past the last one."""
    stream = io.BytesIO(body)
    commands = []
    end_offset = 0
    while True:
        try:
            count = read_header(stream, b"*")
            bulk_strings = [
                (n := read_header(stream, b"$"), stream.read(n + 2))
                for _ in range(count)
            ]
        except TypeError:
            return commands, end_offset
        if not bulk_strings or any(
            data[length:] != b"\r\n" for length, data in bulk_strings
        ):
            return commands, end_offset
        commands.append([data[:-2].decode() for _, data in bulk_strings])
        end_offset = stream.tell()


def test_ingest_command_files_parses_commands_and_records_corruption(
    spark, data_dir, tmp_path
):
    expected, expected_corrupt = [], []
    for file in read_sorted_files(data_dir, "commands"):
        commands, end_offset = read_commands(file["body"].encode())
        for command_no, (cmd, *args) in enumerate(commands, start=1):
            expected.append(
                (
                    file["file_id"],
                    command_no,
                    cmd.upper(),
                    (args or [None])[0],
                    args[1:],
                )
            )
        if end_offset < len(file["body"].encode()):
            expected_corrupt.append((file["file_id"], end_offset))
    assert_same_rows(
        ingest_command_files(spark, data_dir, out_dir=str(tmp_path)), expected
    )
    corrupt_df = spark.read.parquet(str(tmp_path / "commands" / "is_damaged=true"))
    assert_same_rows(corrupt_df.select("file_id", "offset"), expected_corrupt)


def test_ingest_command_files_from_directory(spark, tmp_path):
    (tmp_path / "log.1").write_bytes(encode_command("set", "größe", "a\r\nb").encode())
    commands_df = ingest_command_files(spark, "unused", folder=str(tmp_path))
    assert_same_rows(commands_df.drop("file_id"), [(1, "SET", "größe", ["a\r\nb"])])
