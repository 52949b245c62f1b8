"""Ranked full-text search."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from tallyhouse.functions.dates import DAY_US, micros_between
from tallyhouse.jobs.common import AS_OF, job, resolve_output_dir
from tallyhouse.jobs.search.inputs import (
    PRODUCT_FIELDS,
    load_product_attributes,
    to_product_hits,
    load_product_texts,
    saved_searches,
)
from tallyhouse.operators.slicing import desc
from tallyhouse.search import compound, scoring
from tallyhouse.search.index import StoredIndex, TextIndex
from tallyhouse.search.queries import QueryTerms
from tallyhouse.sources.tables import load_for_parsing, load_table

STOREFRONT_BOOSTS = {"product_name": 2.0, "description": 1.0}
DISPLAY_FIELDS = ("product_name", "category", "price")


@job
def ranked_document_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "license rights rest",
    lang: str = "en",
    size: int = 10,
) -> DataFrame:
    """Return the top documents in language ``lang`` matching ``text``, ranked by BM25.

    Corpus statistics cover all languages, so the language filter does not affect scores.
    """
    docs = load_for_parsing(spark, data_dir, "documents")
    hits = scoring.match_one(docs, "text", text, candidates=col("lang") == lang)
    return scoring.best_hits(hits, size).select("doc_id", "rank", "score")


@job
def batch_match_search(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return the top products by BM25 and the total hit count for each saved full-text search."""
    hits = scoring.match(*_prepare_description_search(spark, data_dir, "match"))
    return to_product_hits(
        scoring.best_hits_with_total(hits, size), "rank", "score", "total_hits"
    )


@job
def search_stored_index(
    spark: SparkSession, data_dir: str, *, size: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Index the catalogue once, and run the saved full-text searches using only that index.

    Subsequent searches need only ``search_catalogue`` and the ``product_index`` directory.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'search-index')}/product_index"
    index = StoredIndex.build(
        load_product_texts(spark, data_dir), PRODUCT_FIELDS, path, DISPLAY_FIELDS
    )
    return search_catalogue(index, saved_searches(spark, data_dir, "match"), size)


def search_catalogue(
    index: StoredIndex, searches: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top products by best-field score for each ``query_text``, with stored fields."""
    queries = QueryTerms.of(searches, "query_text")
    boosts = dict.fromkeys(PRODUCT_FIELDS, 1.0)
    hits = scoring.best_field_match(index.for_queries(queries), queries, boosts)
    top_hits = index.with_stored_fields(scoring.best_hits_with_total(hits, size))
    return to_product_hits(top_hits, "rank", "score", "total_hits", *DISPLAY_FIELDS)


@job
def phrase_search(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Search descriptions for each saved phrase, and return the top products and hit count."""
    hits = scoring.match_phrase(*_prepare_description_search(spark, data_dir, "phrase"))
    top_hits = scoring.best_hits_with_total(hits, size)
    return to_product_hits(top_hits, "rank", "phrase_count", "score", "total_hits")


@job
def bool_search(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the top products for saved searches with must, should, must-not and filter clauses."""
    searches = (
        saved_searches(spark, data_dir, "bool")
        .select(
            "search_id",
            "query_text",
            "should_text",
            "must_not_text",
            "category",
            "min_views",
        )
        .toDF("search_id", *compound.CLAUSES, "category", "min_views")
    )
    queries = QueryTerms.of(searches, *compound.CLAUSES)
    hits = compound.bool_match(
        TextIndex.for_queries(
            load_product_texts(spark, data_dir), ["description"], queries
        ),
        load_product_attributes(spark, data_dir),
        searches,
        queries,
        compound.Filters(term="category", minimum="min_views", minimum_of="view_count"),
        size,
    )
    return to_product_hits(scoring.best_hits(hits, size), "rank", "score")


@job
def storefront_search(
    spark: SparkSession, data_dir: str, *, max_price: int = 1500, size: int = 10
) -> DataFrame:
    """Search names and descriptions of in-stock products up to ``max_price``; sales break ties."""
    queries = QueryTerms.of(saved_searches(spark, data_dir, "match"), "query_text")
    is_eligible = (col("stock_quantity") > 0) & (col("price") <= max_price)
    index = TextIndex.for_queries(
        load_product_texts(spark, data_dir),
        list(STOREFRONT_BOOSTS),
        queries,
        candidates=is_eligible,
    )
    sales = (
        load_table(spark, data_dir, "order_items")
        .groupBy(col("product_id").alias("doc_id"))
        .agg(F.sum("quantity").alias("sales_count"))
    )
    hits = scoring.best_field_match(index, queries, STOREFRONT_BOOSTS).join(
        sales, "doc_id", "left"
    )
    top_hits = scoring.best_hits(
        hits.fillna(0, ["sales_count"]), size, then_by=[desc("sales_count")]
    )
    return to_product_hits(top_hits, "rank", "score", "sales_count")


@job
def boosted_search(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, size: int = 10
) -> DataFrame:
    """Rank by BM25 multiplied by a view-count boost and a Gaussian age decay (0.5 at 30 days)."""
    age_days = micros_between("created_at", lit(as_of)) / DAY_US
    score = (
        col("score")
        * scoring.popularity_factor(col("view_count"), factor=1.2, missing=1)
        * scoring.gaussian_decay(age_days, scale=30)
    )
    hits = scoring.match(*_prepare_description_search(spark, data_dir, "match"))
    boosted = hits.join(load_product_attributes(spark, data_dir), "doc_id").withColumn(
        "score", score
    )
    return to_product_hits(scoring.best_hits(boosted, size), "rank", "score")


@job
def explain_search_scores(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return per-term score contributions and their BM25 inputs for each search's top hits."""
    index, queries = _prepare_description_search(spark, data_dir, "match")
    top_hits = scoring.best_hits(scoring.match(index, queries), size)
    term_scores = scoring.term_scores(index, queries).join(top_hits, list(scoring.HIT))
    return to_product_hits(
        term_scores, "term", "rank", "tf", "dl", "df", "avgdl", "idf", "contribution"
    )


@job
def tfidf_search(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the top products by plain TF-IDF over the concatenated name and description."""
    queries = QueryTerms.of(saved_searches(spark, data_dir, "match"), "query_text")
    combined_text = concat_ws(" ", "product_name", "description")
    docs = load_product_texts(spark, data_dir).withColumn("whole_text", combined_text)
    corpus_size = load_product_attributes(spark, data_dir).agg(count("*")).scalar()
    index = TextIndex.for_queries(docs, ["whole_text"], queries)
    hits = scoring.match_tfidf(index, queries, corpus_size)
    return to_product_hits(scoring.best_hits(hits, size), "rank", "score")


def _prepare_description_search(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[TextIndex, QueryTerms]:
    queries = QueryTerms.of(saved_searches(spark, data_dir, kind), "query_text")
    index = TextIndex.for_queries(
        load_product_texts(spark, data_dir),
        ["description"],
        queries,
        with_positions=kind == "phrase",
    )
    return index, queries
