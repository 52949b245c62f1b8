"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import col

from tallyhouse.llm.chat import (
    PART_FIELDS,
    compute_audit_digests,
    format_conversations,
    text_to_parts,
)
from tallyhouse.llm.jobs import audit_text_chats
from tests.llm.corpus import with_conflicting_columns, generate_prose, table
from tests.support import assert_same_rows

PARTS_TYPE = f"array<struct<{', '.join(map(': '.join, PART_FIELDS.items()))}>>"
TYPED_SCHEMA = f"conv_id long, turn int, role string, parts {PARTS_TYPE}"
PLAIN_SCHEMA = "conv_id long, turn int, role string, text string"
CONTROL_STRINGS = [
    "<turn>",
    "</turn>\n",
    "<role>",
    "</role>",
    "<image/>",
    "&lt;",
    "&amp;",
    "&",
    "\\",
    "😀",
]


def compute_expected_digests(conv_id, messages):
    turns = sorted(
        (turn is None, turn, role or "", text or "") for _, turn, role, text in messages
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    loss_text = "".join(text for *_, role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Is <image/> this? "},
        {"type": "image", "uri": "cat.png", "width": 280, "height": 29},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "text", "text": "😀 See "},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "text", "text": "."},
    ]
    messages_df = table(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], TYPED_SCHEMA
    )
    [chat] = format_conversations(messages_df).collect()
    assert chat.text == (
        "<turn><role>user</role>Is &lt;image/> this? <image/><audio/></turn>\n"
        "<turn><role>assistant</role>😀 See <document/>.</turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["😀 See ", "."]
    assert chat.attachments == [
        ("image", "cat.png", chat.text.index("<image/>"), 20),
        ("audio", "purr.wav", chat.text.index("<audio/>"), 51),
        ("document", "cats.pdf", chat.text.index("<document/>"), 768),
    ]
    assert chat.attachment_tokens == 839


def test_handles_missing_and_invalid_parts(spark):
    parts = [
        None,
        {"type": "video", "text": "a"},
        {"type": "image", "width": -5},
        {"type": "audio", "seconds": float("nan")},
    ]
    messages_df = table(
        spark, [(1, 0, None, None), (1, 1, "x", []), (1, 2, "y", parts)], TYPED_SCHEMA
    )
    [chat] = format_conversations(messages_df).collect()
    assert chat.text == (
        "<turn><role></role></turn>\n<turn><role>x</role></turn>\n"
        "<turn><role>y</role>a<image/><audio/></turn>\n"
    )
    assert [(a.uri, a.tokens) for a in chat.attachments] == [(None, 1), (None, 1)]


def test_round_trip_with_control_strings_ties_and_large_conversation(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(40)]),
            rng.choice([None, *range(12)]),
            rng.choice(["user", "assistant", "assistant", None, "a\n</role>"]),
            rng.choice([None, "", "".join(rng.choices(CONTROL_STRINGS, k=5))]),
        )
        for _ in range(300)
    ]
    # Deduplicate on (conv_id, turn, role) so only identical rows tie and tie order is irrelevant.
    rows = list({row[:3]: row for row in rows}.values())
    rows += [*rows[:20], (99, 0, "assistant", generate_prose(0, 30_000))]
    messages_df = with_conflicting_columns(table(spark, rows, PLAIN_SCHEMA)).withColumn(
        "parts", text_to_parts(col("text"))
    )
    formatted_df = format_conversations(messages_df, segment_turns=8)
    assert formatted_df.filter("conv_id = 0").count() > 4

    expected = [
        compute_expected_digests(i, [row for row in rows if row[0] == i])
        for i in {row[0] for row in rows}
    ]
    assert_same_rows(
        compute_audit_digests(formatted_df).drop("formatted_chars"), expected
    )


def test_tied_turns_are_ordered_by_role_and_text(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "assistant", "c")]
    assert_same_rows(
        audit_text_chats(table(spark, rows, PLAIN_SCHEMA)),
        [(*compute_expected_digests(1, rows), 101)],
    )


def test_handles_empty_input(spark):
    assert audit_text_chats(table(spark, [], PLAIN_SCHEMA)).isEmpty()
