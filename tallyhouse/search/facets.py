"""Facet aggregations over the hits of unranked searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.joins import lookup_join, probe_join, union_all
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import top_per_group
from tallyhouse.plans.lineage import materialize
from tallyhouse.search.analysis import tokens
from tallyhouse.search.queries import QueryTerms


def facet_hits(
    docs: DataFrame, searches: DataFrame, facet: str, size: int, /, **metrics: Column
) -> DataFrame:
    """Return the ``size`` most frequent values of ``facet`` among each search's hits.

    A document is a hit if its ``text`` contains any token of ``query_text``. A null query matches
    everything; all such searches share one pass over the documents. Returns ``rank``,
    ``hit_count`` and ``metrics`` per value, and the search's ``total_hits``. Pass only the
    required columns of ``docs``, since they are shuffled with every hit.
    """
    queries = QueryTerms.of(searches, "query_text")
    query_tokens = queries.rows.select(
        col("term").alias("token"), col("search_id").alias("_query")
    )
    token_matches = probe_join(
        tokens(docs, "text"), query_tokens, ["token"], queries.is_small
    )
    hits = token_matches.drop("token", "pos").distinct()
    facet_counts = materialize(
        union_all([hits, docs.drop("text")])
        .groupBy("_query", facet)
        .agg(
            count("*").alias("hit_count"),
            *(m.alias(name) for name, m in metrics.items()),
        )
    )
    top_values = top_per_group(
        facet_counts.dropna(subset=[facet]),
        ["_query"],
        [desc("hit_count"), facet],
        size,
        rank="rank",
    )
    totals = facet_counts.groupBy("_query").agg(F.sum("hit_count").alias("total_hits"))
    query_key = when(col("query_text").isNotNull(), col("search_id"))
    search_keys = searches.select("search_id", query_key.alias("_query"))
    return lookup_join(
        search_keys, lookup_join(top_values, totals, ["_query"]), ["_query"], "inner"
    ).drop("_query")
