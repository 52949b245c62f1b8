"""Edge-case tests for column functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import array, col

from tallyhouse.functions import json_values as js
from tallyhouse.functions.dates import detect_date_format, parse_timestamp
from tallyhouse.functions.nested import flattened_match, nested_match
from tallyhouse.functions.numbers import (
    parse_log_position,
    readable_size,
    rounded_ratio,
)
from tallyhouse.functions.ranges import overlaps
from tallyhouse.operators.comparison import compute_checksums
from tests.support import collect_rows, utc


def assert_function_outputs(spark, schema, function, cases):
    """Assert that ``function`` returns ``expected`` for each ``(*inputs, expected)`` case."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    results = collect_rows(df.select(function(*map(col, df.columns))))
    assert [result for (result,) in results] == [case[-1] for case in cases]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    cases = [
        (1, 200, Decimal("0.01")),
        (-1, 200, Decimal("-0.01")),
        (10**15 - 1, 2 * 10**17, Decimal("0.00")),
        (2**63 - 1, 1, Decimal(2**63 - 1)),
        (5, 0, None),
        (None, 5, None),
    ]
    assert_function_outputs(spark, "a bigint, b bigint", rounded_ratio, cases)


def test_readable_size_formats_byte_counts(spark):
    cases = [
        (10_239, "10239 bytes"),
        (10_752, "11 kB"),
        (2**60, "1048576 TB"),
        (None, None),
    ]
    assert_function_outputs(spark, "size bigint", readable_size, cases)


def test_parse_timestamp_returns_null_for_invalid_dates(spark):
    cases = [("2024-2-29", utc(2024, 2, 29)), ("2025-2-29", None), ("0000-01-01", None)]
    assert_function_outputs(
        spark,
        "t string",
        lambda text: parse_timestamp(text, detect_date_format(text)),
        cases,
    )


def test_parse_log_position(spark):
    cases = [
        ("16/B374D848", 0x16B374D848),
        ("1/a", 2**32 + 10),
        ("1/", None),
        ("x/1", None),
    ]
    assert_function_outputs(spark, "text string", parse_log_position, cases)


def test_adjacent_and_empty_ranges_do_not_overlap(spark):
    cases = [
        (1, 3, 2, 4, True),
        (1, 2, 2, 3, False),
        (2, 2, None, None, False),
        (None, 2, 1, None, True),
    ]
    assert_function_outputs(spark, "a int, b int, c int, d int", overlaps, cases)


def test_parse_json_requires_exactly_one_value(spark):
    cases = [(' {"a": 1} ', True), ("null", True)]
    cases += [('{"a": 1} x', False), ("1,2", False), ("", False)]
    assert_function_outputs(
        spark, "text string", lambda text: js.parse_json(text).isNotNull(), cases
    )


def test_json_member_handles_special_characters_in_keys(spark):
    def extract_value(text):
        return js.as_integer(js.member(js.parse_json(text), "a.b", "it's"))

    cases = [('{"a.b": {"it\'s": 4}}', 4), ('{"a": {"b": 4}}', None)]
    assert_function_outputs(spark, "text string", extract_value, cases)


def test_flattened_match_allows_predicates_to_match_different_elements(spark):
    predicates = (
        lambda child: child["who"] == "ann",
        lambda child: child["stars"] == 5,
    )

    def evaluate_matches(children):
        return array(
            nested_match(children, *predicates), flattened_match(children, *predicates)
        )

    cases = [
        ([("ann", 5)], [True, True]),
        ([("ann", 1), ("bob", 5)], [False, True]),
        ([("ann", None)], [False, False]),
        (None, [False, False]),
    ]
    assert_function_outputs(
        spark,
        "children array<struct<who: string, stars: int>>",
        evaluate_matches,
        cases,
    )


def test_checksums_are_sensitive_to_null_position(spark):
    rows = [("x", None, None, None), (None, "x", None, None)]
    rows += [
        (None, None, pair, None)
        for pair in [("x", None), (None, "x"), (None, None), None]
    ]
    rows += [(None, None, None, values) for values in [["x", None], [None, "x"], []]]
    schema = "n int, a string, b string, pair struct<c: string, d: string>, values array<string>"
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    single_row_dfs = (df.filter(df.n == n).drop("n") for n in range(len(rows)))
    assert len({compute_checksums(row_df).first() for row_df in single_row_dfs}) == len(
        rows
    )
