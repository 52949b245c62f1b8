"""Corpus-wide text analysis and indexing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from tallyhouse.functions.text import ANALYZERS, STANDARD, strip_html
from tallyhouse.jobs.common import job, resolve_output_dir
from tallyhouse.jobs.search.inputs import PRODUCT_FIELDS, load_product_texts
from tallyhouse.operators.joins import union_all
from tallyhouse.search.analysis import english_tokens, vocabulary
from tallyhouse.search.index import StoredIndex
from tallyhouse.sources.tables import load_for_parsing

# Maps each analyzer to the product column it is applied to.
ANALYZED_COLUMNS = {
    "standard": "description",
    "simple": "description",
    "whitespace": "description",
    "keyword": "product_name",
}


@job
def build_search_index(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a positional index of product names and descriptions, and return its term vectors."""
    path = f"{resolve_output_dir(spark, out_dir, 'search-index')}/product_index"
    index = StoredIndex.build(
        load_product_texts(spark, data_dir), PRODUCT_FIELDS, path
    ).whole()
    return index.term_vectors().select(
        "field",
        "term",
        col("doc_id").alias("product_id"),
        "tf",
        "positions",
        "dl",
        "df",
        "ttf",
    )


@job
def analyzer_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's terms and their counts for each of the four analyzers."""
    products = load_product_texts(spark, data_dir)
    return union_all(
        vocabulary(products, column, ANALYZERS[name]).select(
            lit(name).alias("analyzer"), "*"
        )
        for name, column in ANALYZED_COLUMNS.items()
    )


@job
def english_stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize product descriptions, remove stop words and add each token's English stem."""
    descriptions = load_product_texts(spark, data_dir).select("doc_id", "description")
    return english_tokens(descriptions, "description").withColumnRenamed(
        "doc_id", "product_id"
    )


@job
def strip_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain text and token count of each web page."""
    return (
        load_for_parsing(spark, data_dir, "pages")
        .select("page_id", strip_html("html").alias("text"))
        .withColumn("token_count", coalesce(array_size(STANDARD.split("text")), lit(0)))
    )
