"""Load training corpus tables and prepare them as inputs for operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, to_json, xxhash64

from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import explode_series
from tallyhouse.operators.windows import first_per_group
from tallyhouse.sources.parquet import set_aside
from tallyhouse.sources.tables import SCHEMAS, load_for_parsing, table_path

# Rows with more copies than this are distributed across multiple tasks to avoid skew.
_HOT_KEY_ROWS = 64


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name.

    The tables are ``documents(doc_id, text, lang, source, n_chars)``,
    ``pages(page_id, url, html)``, ``labels(doc_id, quality)``, ``embeddings(vec_id, embedding)``
    and ``conversations(conv_id, turn, role, text)``. The last three keep their stored numeric types.
    """
    if name in SCHEMAS:
        return load_for_parsing(spark, data_dir, name)
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions; null text becomes empty."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), null_to_empty("text").alias("text")
    )


def seeded_sample(df: DataFrame, id_column: str, size: int, seed: int = 0) -> DataFrame:
    """Return the first ``size`` rows ordered by seeded id hash, regardless of partitioning.

    Rows that are very unlikely to be selected are filtered at the scan to keep the sort small.
    """
    id_hash = xxhash64(lit(seed), id_column)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(size)


def salt_hot_doc_ids(df: DataFrame) -> DataFrame:
    """Add a ``copy`` salt that numbers the duplicate rows of hot ``doc_id`` keys, or 0 otherwise.

    Hash and range partitioning cannot separate identical rows, so without a salt they would all
    land in one task. Detecting hot keys reads only the ``doc_id`` column.
    """
    counts = df.groupBy("doc_id").count()
    hot_keys = set_aside(counts.filter(col("count") > _HOT_KEY_ROWS).select("doc_id"))
    unsalted = df.withColumn("copy", lit(0).cast("long"))
    if hot_keys.isEmpty():
        return unsalted
    hot_row_counts = (
        lookup_join(df, hot_keys, ["doc_id"], "left_semi").groupBy(df.columns).count()
    )
    salted = explode_series(
        hot_row_counts, "copy", lit(0), col("count") - 1, spread=True
    )
    return lookup_join(unsalted, hot_keys, ["doc_id"], "left_anti").unionByName(
        salted.drop("count")
    )


def content_hash(docs: DataFrame) -> Column:
    """Hash ``text``, and ``source`` if present, to distinguish rows that share an id."""
    source = [to_json(array("source"))] if "source" in docs.columns else []
    return xxhash64(*source, "text").alias("content_hash")


def take_copies(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate rows of ``docs`` unchanged, per ``copy_counts(doc_id, content_hash, copies)``.

    Rows that share an id, including null, remain separate documents unless their content also
    matches, in which case they are deduplicated and their copy counts summed. Text is shuffled
    once, and a second time only if a row has so many copies that they must be spread across tasks.
    """
    doc_id = col("doc_id").cast("long")
    # Use an array as a null-safe join key: unlike bare ids, arrays with a null id compare equal.
    counts_by_key = set_aside(
        copy_counts.filter(col("copies") > 0)
        .groupBy(array(doc_id, "content_hash").alias("key"))
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = docs.select(
        array(doc_id, content_hash(docs)).alias("key"), struct("*").alias("row")
    )
    selected = first_per_group(keyed_docs, ["key"], ["row.text"]).join(
        counts_by_key, "key"
    )
    has_hot_keys = not counts_by_key.filter(col("copies") > _HOT_KEY_ROWS).isEmpty()
    return explode_series(selected, "copy", lit(1), col("copies"), has_hot_keys).select(
        "row.*"
    )
