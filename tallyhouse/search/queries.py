"""Query terms, extracted with the same text analysis as the documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tallyhouse.functions.text import STANDARD, Analyzer
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import broadcast_if, fits_broadcast
from tallyhouse.search.analysis import postings


@dataclass(frozen=True)
class QueryTerms:
    """Analyzed queries, with one row per ``search_id``, ``clause`` and distinct ``term``.

    ``offsets`` lists the term's positions in the clause; ``length`` is the clause's token count.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, searches: DataFrame, *clauses: str, analyzer: Analyzer = STANDARD
    ) -> QueryTerms:
        """Analyze the text columns ``clauses`` and check whether the result can be broadcast."""
        analyzed = (
            searches.unpivot("search_id", list(clauses), "clause", "text")
            .select("search_id", "clause", analyzer.terms("text").alias("terms"))
            .withColumn("length", size("terms"))
        )
        query_terms = postings(analyzed, "terms", with_positions=True).select(
            "search_id", "clause", "term", col("positions").alias("offsets"), "length"
        )
        materialized = materialize(query_terms)
        return cls(materialized, fits_broadcast(materialized))

    def query_side(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the query set is small. It should have only a few values per term."""
        return broadcast_if(self.is_small, df)
