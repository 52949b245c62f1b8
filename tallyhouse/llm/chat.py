"""Format conversations whose messages are lists of typed parts: text, images, audio, documents.

Each turn is rendered as ``<turn><role>user</role>What is this? <image/></turn>`` plus a newline.
``&`` and ``<`` are escaped in text and roles, so every ``<`` in the output comes from the template.
The output also includes the loss spans and one attachment per placeholder, in order, with its URI
and the number of tokens that a model's encoder expands it to.
"""

from __future__ import annotations

import hashlib
import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.logic import bind
from tallyhouse.llm.expressions import null_to_empty, make_struct, prefix_sums, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.sources.parquet import set_aside

#: Schema of a message part. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")

_TURN_PATTERN = "(?s)<turn><role>([^<]*+)</role>(.*?)</turn>\n"
_TURN_ORDER = ["is_unnumbered", "turn", "role", "opening", "content_hash"]
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class PartVisitor(ABC):
    """Visitor that dispatches on a part's type. Null and unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .when(part.type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Visitor that renders each part's ``text`` and sets ``uri`` and ``tokens`` for attachments.

    A missing or invalid size counts as one patch, frame or page.
    """

    patch_pixels: int = 28
    frames_per_second: int = 25
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        null = lit(None)
        return make_struct(
            type=lit("text"), text=escape(part.text), uri=null, tokens=null
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _ceil_to_units(pixels / self.patch_pixels)
            for pixels in (part.width, part.height)
        )
        return self._placeholder(part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            part, _ceil_to_units(part.seconds * self.frames_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            part, _ceil_to_units(part.pages) * self.tokens_per_page
        )

    def _placeholder(self, part: Column, tokens: Column) -> Column:
        tag = concat(lit("<"), part.type, lit("/>"))
        return make_struct(type=part.type, text=tag, uri=part.uri, tokens=tokens)


def escape(text: Column) -> Column:
    return replace(
        replace(null_to_empty(text), lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
    )


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def text_to_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only message."""
    null_fields = {name: lit(None).cast(dtype) for name, dtype in PART_FIELDS.items()}
    return array(make_struct(**null_fields | {"type": lit("text"), "text": text}))


def format_conversations(
    messages: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    segment_turns: int = 256,
) -> DataFrame:
    """Format ``messages(conv_id, turn, role, parts)``, one row per conversation and ``segment``.

    Conversations with more than ``segment_turns`` turns are split into segments to limit row and
    task size; the rest form a single segment with ``is_whole`` set. Each row contains ``text``,
    ``loss_spans`` (the text parts of assistant turns), ``attachments`` and their total
    ``attachment_tokens``. Offsets are zero-based and measured in code points.

    Messages are ordered by turn, nulls last, with ties broken by role and then content. Duplicate
    rows are kept as separate turns. Null roles, texts and part lists are treated as empty, and
    null ids form one conversation. Empty input produces no rows, and extra columns are ignored.
    """
    turns = _assign_segments(_build_turns(messages, flattener), segment_turns)
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "pieces")))
    segments = turns.groupBy("conv_id", "segment", "is_whole").agg(
        _add_piece_offsets(flatten(transform(sorted_turns, _add_turn_markers))).alias(
            "pieces"
        )
    )
    attachments = F.filter("pieces", lambda piece: piece.type.isin(*ATTACHMENT_TYPES))
    loss_pieces = F.filter(
        "pieces", lambda piece: piece.in_loss & (piece.end > piece.start)
    )
    return segments.select(
        "conv_id",
        "segment",
        "is_whole",
        concat_ws("", "pieces.text").alias("text"),
        transform(loss_pieces, lambda p: make_struct(start=p.start, end=p.end)).alias(
            "loss_spans"
        ),
        transform(
            attachments,
            lambda p: make_struct(
                type=p.type, uri=p.uri, start=p.start, tokens=p.tokens
            ),
        ).alias("attachments"),
        total(attachments.tokens).try_cast("long").alias("attachment_tokens"),
    )


def parse_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` parsed from the formatted text and ``loss_text`` from its loss spans."""
    text = col("text")
    roles, bodies = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    turns = zip_with(
        roles, bodies, lambda r, b: make_struct(role=unescape(r), text=unescape(b))
    )
    span_texts = transform(
        "loss_spans", lambda s: substring(text, s.start + 1, s.end - s.start)
    )
    return formatted.withColumns(
        {"turns": turns, "loss_text": unescape(concat_ws("", span_texts))}
    )


def compute_audit_digests(formatted: DataFrame) -> DataFrame:
    """Parse the formatted text and compute counts and SHA-256 digests for each conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Hashing is
    sequential, so the segments of a long conversation are streamed through one hasher in order.
    """
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    segments = parse_formatted_conversations(formatted).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", lines).cast("binary").alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        col("loss_text").cast("binary").alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "segment",
        "is_whole",
    )
    hash_columns = {name: sha2(name, 256) for name in ("turns_sha256", "loss_sha256")}
    single_segment = (
        segments.where("is_whole").withColumns(hash_columns).drop("segment", "is_whole")
    )
    multi_segment = segments.where(~col("is_whole")).repartition("conv_id")
    sorted_segments = multi_segment.sortWithinPartitions("conv_id", "segment").drop(
        "segment", "is_whole"
    )
    return single_segment.unionByName(
        sorted_segments.mapInArrow(_digest_segments, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _ceil_to_units(amount: Column) -> Column:
    return greatest(ceil(amount.try_cast("decimal(15, 6)")), lit(1)).cast("long")


def _build_turns(messages: DataFrame, flattener: PartFlattener) -> DataFrame:
    flattened = messages.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        transform(coalesce("parts", array()), flattener.visit).alias("pieces"),
    )
    # Content is only a tie-breaker, so use a prefix and a hash to keep the sort key small.
    text_prefix = left(concat_ws("", "pieces.text"), lit(64))
    return flattened.withColumns(
        {"opening": text_prefix, "content_hash": xxhash64("pieces")}
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Assign segments. Only long conversations need row numbers, computed across many tasks."""
    counts = turns.groupBy("conv_id").count()
    long_conv_ids = set_aside(
        counts.where(col("count") > segment_turns).select("conv_id")
    )
    short_convs = lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti")
    long_convs = lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi")
    numbered = with_windows(long_convs, ["conv_id"], _TURN_ORDER, segment=row_number())
    segment = floor((col("segment") - 1) / segment_turns)
    return short_convs.withColumns(
        {"segment": lit(0), "is_whole": lit(True)}
    ).unionByName(numbered.withColumns({"segment": segment, "is_whole": lit(False)}))


def _add_turn_markers(turn: Column) -> Column:
    """Wrap a turn's pieces in opening and closing markers and set ``in_loss`` on each piece."""

    def make_marker(text: Column) -> Column:
        return array(
            make_struct(type=lit("marker"), text=text, uri=lit(None), tokens=lit(None))
        )

    opening_marker = make_marker(
        concat(lit("<turn><role>"), escape(turn.role), lit("</role>"))
    )
    return transform(
        concat(opening_marker, turn.pieces, make_marker(lit("</turn>\n"))),
        lambda p: p.withField(
            "in_loss", (turn.role == "assistant") & (p.type == "text")
        ),
    )


def _add_piece_offsets(pieces: Column) -> Column:
    def set_offsets(piece: Column, end: Column) -> Column:
        return piece.withField("start", end - length(piece.text)).withField("end", end)

    def set_all_offsets(bound_pieces: Column) -> Column:
        lengths = transform(bound_pieces, lambda piece: length(piece.text))
        return zip_with(bound_pieces, prefix_sums(lengths), set_offsets)

    return bind(pieces, set_all_offsets)


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in itertools.groupby(rows, key=lambda row: row["conv_id"]):
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
        for segment in segments:
            for name in counts:
                counts[name] += segment[name]
            for name, hasher in hashers.items():
                hasher.update(segment[name])
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | counts | digests], _DIGEST_SCHEMA
        )
