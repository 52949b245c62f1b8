"""Tokenize a corpus and build postings and vocabularies."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.text import STANDARD, Analyzer
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import fits_broadcast
from tallyhouse.search.stemming import with_stems

# English words that are too common to be worth searching for.
ENGLISH_STOP_WORDS = """
    a an and are as at be but by for if in into is it no not of on or such that the their then
    there these they this to was will with
""".split()

_HOT_WORD_SAMPLE_FRACTION = 0.02


def tokens(
    docs_df: DataFrame, text_col: str, analyzer: Analyzer = STANDARD
) -> DataFrame:
    """Replace ``text_col`` with one row per ``token`` and its 0-based position ``pos``."""
    passthrough_cols = [name for name in docs_df.columns if name != text_col]
    return docs_df.select(
        *passthrough_cols, posexplode(analyzer.split(text_col)).alias("pos", "token")
    ).withColumn("token", analyzer.normalize(col("token")))


def postings(
    docs_df: DataFrame, terms_col: str, with_positions: bool = False
) -> DataFrame:
    """Replace the ``terms_col`` array with one row per distinct ``term`` and its frequency ``tf``.

    Each array is sorted and run-length encoded to avoid a shuffle. If ``with_positions`` is set,
    ``positions`` lists the term's 0-based positions.
    """
    passthrough_cols = [name for name in docs_df.columns if name != terms_col]
    entries = col(terms_col)
    if with_positions:
        positions = sequence(lit(0), size(terms_col) - 1).alias("pos")
        entries = when(
            size(terms_col) > 0, arrays_zip(entries.alias("term"), positions)
        )

    def term_at(index: Column) -> Column:
        entry = get("_sorted", index)
        return entry["term"] if with_positions else entry

    def mark_run_start(_: Column, index: Column) -> Column:
        return when(~term_at(index).eqNullSafe(term_at(index - 1)), index)

    def build_posting(start: Column, run_index: Column) -> Column:
        tf = coalesce(get("_starts", run_index + 1), size("_sorted")) - start
        fields = [term_at(start).alias("term"), tf.alias("tf")]
        if with_positions:
            fields.append(F.slice("_sorted", start + 1, tf)["pos"].alias("positions"))
        return struct(*fields)

    return (
        docs_df.withColumn("_sorted", sort_array(entries))
        .withColumn("_starts", array_compact(transform("_sorted", mark_run_start)))
        .select(*passthrough_cols, inline(transform("_starts", build_posting)))
    )


def vocabulary(docs_df: DataFrame, text_col: str, analyzer: Analyzer) -> DataFrame:
    """Compute the document frequency and total occurrence count of each ``term``."""
    return (
        postings(docs_df.select(analyzer.terms(text_col).alias("terms")), "terms")
        .groupBy("term")
        .agg(count("*").alias("doc_count"), F.sum("tf").alias("total_count"))
    )


def english_tokens(
    docs_df: DataFrame, text_col: str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Tokenize, remove stop words and add each token's ``stem``, preserving original positions.

    Only distinct tokens are stemmed, and only stems that differ from their token are joined back.
    """

    def tokenize_without_stop_words(df: DataFrame) -> DataFrame:
        return tokens(df, text_col).filter(~col("token").isin(*stop_words))

    tokens_df = tokenize_without_stop_words(docs_df)
    stems_df = materialize(
        with_stems(tokens_df.select("token").distinct(), "token")
    ).filter("stem <> token")
    if fits_broadcast(stems_df):
        joined_df = tokens_df.join(broadcast(stems_df), "token", "left")
    else:
        sampled_tokens_df = tokenize_without_stop_words(
            docs_df.sample(_HOT_WORD_SAMPLE_FRACTION, 0)
        )
        joined_df = salted_join(
            tokens_df,
            stems_df,
            ["token"],
            "left",
            spread_by="doc_id",
            keys_like=sampled_tokens_df,
        )
    return joined_df.select(*tokens_df.columns, coalesce("stem", "token").alias("stem"))
