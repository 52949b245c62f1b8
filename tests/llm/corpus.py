"""Synthetic documents for testing the training-data operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ne ti ko lu ran sel mor dé qui ßa ño th er on".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score size key row copies draw words lines spans failures kept fingerprint root count label
    payload digest original_id segment pieces shard ids start place source_size lists _salt a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences and paragraphs of random synthetic words."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator.startswith(".")
    return "".join(parts).rstrip(" ,.\n") + "."


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank, long and unusual Unicode texts, a duplicate row and a null ID."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, "one"),
        (-5, "Two halves  WORDS\n\n"),
        (-6, "😀 中文   é\x00 İ\r\n😀 中文   é\x00 İ\r\n"),
        (-7, generate_prose(7, 30_000)),
        (-8, generate_prose(8, 40)),
        (-8, generate_prose(8, 40)),
        (None, generate_prose(9, 40)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names may collide with an operator's own columns."""
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows and add conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string")
    ).repartition(2)
