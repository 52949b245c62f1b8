"""Find and redact credentials using known patterns and statistical randomness tests.

Every long substring that matches an encoding's alphabet is treated as a secret unless the tests in
``randomness`` reject the hypothesis that it is random. A length-weighted Benjamini-Hochberg
procedure controls the false discovery rate (``fdr``): the expected fraction of truly random strings
among those rejected in a document. Uses only row-level built-in functions, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.logic import bind
from tallyhouse.llm.expressions import null_to_empty, make_struct, prefix_sums
from tallyhouse.llm.randomness import (
    combined_p_value,
    false_discovery_cutoff,
    infer_encoding,
    log_p_values,
)
from tallyhouse.llm.tables import select_id_and_text
from tallyhouse.plans.lineage import with_columns_evaluated_once

#: Maps each kind to its regex, the capture group of the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
MIN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.05

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"


def scan_secrets(
    docs: DataFrame, min_length: int = MIN_LENGTH, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` that ``find_secret_spans`` detects in the full text.

    Returns one row per input row, including duplicates and null ids, so empty input gives empty
    output. Null or empty text has no spans. Other input columns are ignored.
    """
    spans = find_secret_spans(col("text"), min_length, fdr)
    return with_columns_evaluated_once(select_id_and_text(docs), spans=spans).drop(
        "text"
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    length_column: str | None = None,
    min_length: int = MIN_LENGTH,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, keeping all rows and columns of ``docs``.

    Overlapping or adjacent spans become one marker, and ``length_column`` is set to the redacted
    text's length. Rows without secrets, including those with null text, are unchanged.
    """
    text = col("row.text")
    redacted = col("redacted")
    spans = find_secret_spans(null_to_empty(text), min_length, fdr)
    redacted_df = with_columns_evaluated_once(
        docs.select(struct("*").alias("row")),
        redacted=bind(
            spans, lambda s: when(size(s) > 0, _redact_spans(text, s, marker))
        ),
    )
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = coalesce(redacted, text)
    if length_column in columns:
        columns[length_column] = coalesce(length(redacted), columns[length_column])
    return redacted_df.select([column.alias(name) for name, column in columns.items()])


def find_secret_spans(text: Column, min_length: int, fdr: float) -> Column:
    """Return an array of (kind, start, end), with zero-based, end-exclusive code point offsets.

    The kind is either a key of ``PATTERNS``, whose span covers the full match, or
    ``random_<encoding>`` for substrings of at least ``min_length`` characters that pass the
    randomness tests. Spans may overlap and are sorted by start, then by kind in the order above.
    """
    span_arrays = [
        *(_find_pattern_spans(text, kind) for kind in PATTERNS),
        _find_random_spans(text, min_length, fdr),
    ]

    def add_sort_key(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda s: make_struct(
                start=s.start, rank=lit(rank), end=s.end, kind=s.kind
            ),
        )

    sorted_spans = sort_array(
        concat(*(add_sort_key(spans, rank) for rank, spans in enumerate(span_arrays)))
    )
    return transform(sorted_spans, lambda s: _make_span(s.kind, s))


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = PATTERNS[kind]
    valid_matches = F.filter(
        _find_matches(text, pattern),
        lambda match: length(regexp_extract(match.value, pattern, group)) >= min_length,
    )
    return transform(valid_matches, lambda match: _make_span(lit(kind), match))


def _find_random_spans(text: Column, min_length: int, fdr: float) -> Column:
    """Return the spans of candidates for which the randomness hypothesis is not rejected."""

    def score_candidate(match: Column, encoding: Column) -> Column:
        # Long non-random strings fail by a wide margin, so require stronger evidence for long
        # candidates to avoid missing long keys. No weight exceeds 1, so the FDR stays controlled.
        weight = (min_length / length(match.value)) ** 3
        p_value = combined_p_value(log_p_values(match.value, encoding))
        span = _make_span(concat(lit("random_"), encoding), match)
        return when(
            encoding.isNotNull(), make_struct(span=span, weighted_p=p_value / weight)
        )

    def select_random_spans(candidates: Column) -> Column:
        cutoff = false_discovery_cutoff(candidates.weighted_p, fdr)
        return bind(
            cutoff,
            lambda threshold: F.filter(
                candidates, lambda c: c.weighted_p > threshold
            ).span,
        )

    candidates = transform(
        _find_candidates(text, min_length),
        lambda match: bind(
            infer_encoding(match.value),
            lambda encoding: score_candidate(match, encoding),
        ),
    )
    return bind(
        F.filter(candidates, lambda candidate: candidate.isNotNull()),
        select_random_spans,
    )


def _find_candidates(text: Column, min_length: int) -> Column:
    """Find long base64 substrings and their long alphanumeric parts, e.g. a key after a prefix."""

    def with_submatches(match: Column) -> Column:
        parts = transform(
            _find_matches(match.value, f"[A-Za-z0-9]{{{min_length},}}"),
            lambda p: make_struct(
                start=match.start + p.start, end=match.start + p.end, value=p.value
            ),
        )
        return concat(
            array(match), F.filter(parts, lambda part: part.value != match.value)
        )

    return flatten(
        transform(
            _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), with_submatches
        )
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with offsets from cumulative lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(zip_with(gaps, values, lambda a, b: length(a) + length(b)))
        matches = zip_with(
            values,
            ends,
            lambda v, end: make_struct(start=end - length(v), end=end, value=v),
        )
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_SCHEMA))

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Join the segments of ``text`` outside all spans, using ``marker`` as the separator.

    With starts and ends sorted independently, a segment is uncovered if it lies between the i-th
    end and the next start.
    """

    def extract_uncovered_segments(chars: Column) -> Column:
        gaps = zip_with(
            array_prepend(sort_array(spans.end), 0),
            array_append(spans.start, size(chars)),
            lambda start, end: make_struct(start=start, length=end - start),
        )
        uncovered = F.filter(
            gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == size(spans))
        )
        return transform(
            uncovered, lambda g: concat_ws("", F.slice(chars, g.start + 1, g.length))
        )

    return concat_ws(marker, bind(split(text, ""), extract_uncovered_segments))


def _make_span(kind: Column, match: Column) -> Column:
    return make_struct(kind=kind, start=match.start, end=match.end)
