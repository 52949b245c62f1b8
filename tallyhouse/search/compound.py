"""Boolean queries that combine scoring clauses with filters and exclusions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    log2,
    sequence,
    struct,
    transform,
    when,
)

from tallyhouse.operators.joins import probe_join
from tallyhouse.operators.windows import row_number, with_windows
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import broadcast_if_small
from tallyhouse.search.index import TextIndex
from tallyhouse.search.queries import QueryTerms
from tallyhouse.search.scoring import HIT, term_scores

CLAUSES = ("must", "should", "must_not")


@dataclass(frozen=True)
class Filters:
    """Column names for a search's term and range filters. A null search value disables a filter."""

    #: Term filter: a column in both searches and documents whose values must be equal.
    term: str
    #: Range filter on integers: the document's ``minimum_of`` must be >= the search's ``minimum``.
    minimum: str
    minimum_of: str

    def are_present(self) -> Column:
        return col(self.term).isNotNull() | col(self.minimum).isNotNull()


def bool_match(
    index: TextIndex,
    docs_df: DataFrame,
    searches_df: DataFrame,
    queries: QueryTerms,
    filters: Filters,
    limit: int,
) -> DataFrame:
    """Return the hits for boolean searches whose text ``CLAUSES`` are analyzed in ``queries``.

    A clause matches on any of its terms and is ignored if it has none. ``must`` and ``should``
    add to the score; ``should`` is required only if there is neither a ``must`` nor a filter.
    Hits with no text match all score 0 and rank by ID, so only enough of them are returned to
    determine each search's top ``limit`` hits.
    """
    plans_df = materialize(_build_search_plans(searches_df, queries, filters))
    attributes_df = docs_df.select("doc_id", filters.term, filters.minimum_of)
    passes_range_filter = col("_minimum").isNull() | (
        col(filters.minimum_of) >= col("_minimum")
    )
    passes_term_filter = col("_term").isNull() | (col("_term") == col(filters.term))
    is_text_optional = col("_required").isNull()
    clause = col("clause")

    text_matches_df = materialize(
        term_scores(index, queries)
        .join(broadcast_if_small(plans_df), "search_id")
        .groupBy(*HIT, "_required", "_term", "_minimum")
        .agg(
            F.sum("contribution").alias("score"),
            bool_or(is_text_optional | (clause == col("_required"))).alias(
                "_is_enough"
            ),
            bool_or(clause == "must_not").alias("_is_excluded"),
        )
    )
    scored_df = (
        text_matches_df.filter(col("_is_enough") & ~col("_is_excluded"))
        .join(attributes_df, "doc_id")
        .filter(passes_term_filter & passes_range_filter)
    )
    optional_matches_df = text_matches_df.filter(is_text_optional)
    exclusion_counts_df = (
        optional_matches_df.filter("_is_excluded").groupBy("search_id").count()
    )
    filter_plans_df = (
        plans_df.filter(is_text_optional)
        .join(exclusion_counts_df, "search_id", "left")
        .fillna(0, ["count"])
    )
    filter_matches_df = _find_first_filter_matches(
        attributes_df,
        filters,
        filter_plans_df.withColumn("count", col("count") + limit),
    )
    unscored_df = filter_matches_df.join(optional_matches_df, list(HIT), "left_anti")
    return scored_df.select(*HIT, "score").union(unscored_df.select(*HIT, lit(0.0)))


def _find_first_filter_matches(
    attributes_df: DataFrame, filters: Filters, plans_df: DataFrame
) -> DataFrame:
    """Return filter matches for each search, including at least the ``count`` lowest document IDs.

    Each document belongs to a few buckets (``shelf``), and a search's filters select disjoint
    buckets. Each requested bucket is ranked by document ID once. A search joins only the top
    ranks, in tiers that double in size, so the cost scales with the result size rather than with
    documents times searches.
    """
    probes_df = materialize(
        plans_df.withColumn(
            "shelf", explode(_range_join_keys(col("_minimum"), is_bound=True))
        )
        .withColumn("shelf", col("shelf").withField("term", col("_term")))
        .select("search_id", "count", "shelf")
    )
    term_and_wildcard = array_distinct(array(filters.term, lit(None)))
    bucketed_docs_df = (
        attributes_df.withColumn("_term", explode(term_and_wildcard))
        .withColumn(
            "shelf", explode(_range_join_keys(col(filters.minimum_of), is_bound=False))
        )
        .select("doc_id", col("shelf").withField("term", col("_term")).alias("shelf"))
    )
    candidates_df = probe_join(
        bucketed_docs_df, probes_df.select("shelf").distinct(), ["shelf"]
    )
    ranked_df = with_windows(
        materialize(candidates_df), ["shelf"], ["doc_id"], place=row_number()
    )
    tiers = sequence(lit(0), floor(log2("count")))
    return probe_join(
        ranked_df.withColumn("tier", floor(log2("place"))),
        probes_df.withColumn("tier", explode(tiers)),
        ["shelf", "tier"],
    ).filter(col("place") <= col("count"))


def _range_join_keys(value: Column, is_bound: bool) -> Column:
    """Build equi-join keys: a value and a bound share exactly one if value >= bound, else none.

    A greater value has the same binary prefix as the bound down to a bit that is set only in the
    value; the key is that bit's position and the prefix above it. Equal numbers share a dedicated
    exact-match key, and every value, including null, also gets the key of a null bound.
    """

    def build_key(bit: Column, prefix: Column) -> Column:
        return struct(bit.alias("bit"), prefix.alias("above"))

    def build_prefix_key(bit: Column) -> Column:
        shifted = call_function("shiftrightunsigned", unsigned, bit)
        return when(
            shifted.bitwiseAND(1) != int(is_bound), build_key(bit, shifted.bitwiseOR(1))
        )

    unsigned = value.cast("bigint").bitwiseXOR(-(2**63))
    exact_key = build_key(lit(-1), unsigned)
    unbounded_key = build_key(lit(-1), lit(None))
    base_keys = array(
        exact_key, when(lit(not is_bound) & value.isNotNull(), unbounded_key)
    )
    return array_compact(
        concat(base_keys, transform(sequence(lit(0), lit(63)), build_prefix_key))
    )


def _build_search_plans(
    searches_df: DataFrame, queries: QueryTerms, filters: Filters
) -> DataFrame:
    """Return each search's filter values and the clause that a hit must match, if any."""
    clauses_df = queries.rows.groupBy("search_id").agg(
        collect_set("clause").alias("_clauses")
    )
    required_clause = when(array_contains("_clauses", "must"), "must").when(
        array_contains("_clauses", "should") & ~filters.are_present(), "should"
    )
    return searches_df.join(clauses_df, "search_id", "left").select(
        "search_id",
        required_clause.alias("_required"),
        col(filters.term).alias("_term"),
        col(filters.minimum).alias("_minimum"),
    )
