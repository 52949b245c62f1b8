"""A three-table inverted index, either built for specific queries or persisted for reuse."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from tallyhouse.functions.text import STANDARD, Analyzer
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.sizing import parallelism
from tallyhouse.search.analysis import postings
from tallyhouse.search.queries import QueryTerms
from tallyhouse.sources.files import Folder
from tallyhouse.sources.parquet import publish

# Sentinel term that no analyzer can produce, added once to every text with tokens. Its postings
# provide the field-level statistics, so the corpus is tokenized only once.
_WHOLE_TEXT_TERM = ""

_BUCKET_COLUMN = "term_bucket"
_BUCKET_COUNT_METADATA = "_term_buckets"
_IS_CANDIDATE_COLUMN = "_is_candidate"
_MIN_BUCKETS = 16


@dataclass(frozen=True)
class TextIndex:
    """Postings and the statistics needed for ranking."""

    #: ``field``, ``term``, ``doc_id``, ``tf``, document length ``dl`` and optional ``positions``.
    postings: DataFrame
    #: ``field``, ``term``, document frequency ``df`` and total term frequency ``ttf``.
    terms: DataFrame
    #: ``field``, the number of documents with tokens ``doc_count``, and their ``total_length``.
    fields: DataFrame

    @classmethod
    def for_queries(
        cls,
        docs: DataFrame,
        fields: Sequence[str],
        queries: QueryTerms,
        with_positions: bool = False,
        analyzer: Analyzer = STANDARD,
        candidates: Column | None = None,
    ) -> TextIndex:
        """Build a temporary index for ``queries``, with statistics over the whole corpus.

        For a small query set, non-query terms are filtered out before aggregation. If the
        ``candidates`` predicate is given, only matching documents keep their postings for scoring.
        """
        docs = docs.withColumn(
            _IS_CANDIDATE_COLUMN, lit(True) if candidates is None else candidates
        )
        tokenized = _tokenize_fields(
            docs, ["doc_id", _IS_CANDIDATE_COLUMN], fields, analyzer
        )
        if queries.is_small:
            entries = _build_query_postings(
                queries, tokenized, analyzer, with_positions
            )
        else:
            entries = _build_postings(tokenized, analyzer, with_positions)
        index = cls._from_entries(materialize(entries))
        return replace(
            index,
            postings=index.postings.filter(_IS_CANDIDATE_COLUMN).drop(
                _IS_CANDIDATE_COLUMN
            ),
        )

    @classmethod
    def _from_entries(cls, entries: DataFrame) -> TextIndex:
        is_sentinel = col("term") == _WHOLE_TEXT_TERM
        term_postings = entries.filter(~is_sentinel)
        term_stats = term_postings.groupBy("field", "term").agg(
            count("*").alias("df"), F.sum("tf").alias("ttf")
        )
        field_stats = (
            entries.filter(is_sentinel)
            .groupBy("field")
            .agg(count("*").alias("doc_count"), F.sum("dl").alias("total_length"))
        )
        return cls(term_postings, term_stats, field_stats)

    def term_vectors(self) -> DataFrame:
        """Join the postings with their term statistics."""
        return salted_join(
            self.postings, self.terms, ["field", "term"], "left", spread_by="doc_id"
        )


class StoredIndex:
    """A persisted index with positions and stored fields, reusable across sessions.

    Postings are stored twice. The ``postings`` table is partitioned by term hash and sorted by
    term, so a search reads only the partitions and Parquet pages that contain its terms. The
    ``vectors`` table is sorted by document.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the index that ``build`` stored at ``path``."""
        self._spark, self._path = spark, path
        self._bucket_count = int(Folder(spark, path).read_text(_BUCKET_COUNT_METADATA))
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str],
        path: str,
        stored_fields: Sequence[str] = (),
        term_buckets: int | None = None,
        analyzer: Analyzer = STANDARD,
    ) -> StoredIndex:
        """Index the text columns ``fields`` and persist ``stored_fields`` to return with hits.

        ``term_buckets`` defaults to the session's parallelism, with a floor of ``_MIN_BUCKETS``.
        """
        spark = docs.sparkSession
        index_dir = Folder(docs.sparkSession, path)
        if not index_dir.holds(_BUCKET_COUNT_METADATA):
            bucket_count = term_buckets or max(parallelism(spark), _MIN_BUCKETS)
            index_dir.write_text(_BUCKET_COUNT_METADATA, str(bucket_count))
        index = cls(spark, path)

        entries = _build_postings(
            _tokenize_fields(docs, ["doc_id"], fields, analyzer), analyzer, True
        )
        by_term = (
            index._publish("vectors", entries.sortWithinPartitions("doc_id"))
            .withColumn(_BUCKET_COLUMN, index._bucket())
            .hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, "term")
        )
        full_index = TextIndex._from_entries(
            index._publish("postings", by_term, _BUCKET_COLUMN)
        )
        index._publish("terms", full_index.terms.sortWithinPartitions("term"))
        index._publish("fields", full_index.fields)
        if stored_fields:
            index._publish(
                "stored",
                docs.select("doc_id", *stored_fields).sortWithinPartitions("doc_id"),
            )
        return index

    def whole(self) -> TextIndex:
        return self._part(self._table("postings"))

    def for_queries(self, queries: QueryTerms) -> TextIndex:
        """Load the index for ``queries``, pushing down term filters if the query set is small."""
        if not queries.is_small:
            return self.whole()
        terms_and_buckets = queries.rows.agg(
            collect_set("term"), collect_set(self._bucket())
        ).first()
        is_query_term = col("term").isin(terms_and_buckets[0])
        subset = self._part(
            self._table("postings").filter(
                is_query_term & col(_BUCKET_COLUMN).isin(terms_and_buckets[1])
            )
        )
        return replace(subset, terms=subset.terms.filter(is_query_term))

    def of_documents(self, doc_ids: Collection[int]) -> TextIndex:
        """Load the index for a small set of documents, pushing the ID filter down to the scan."""
        return self._part(
            self._table("vectors").filter(col("doc_id").isin(list(doc_ids)))
        )

    def with_stored_fields(self, hits: DataFrame) -> DataFrame:
        return hits.join(self._table("stored"), "doc_id")

    def _part(self, entries: DataFrame) -> TextIndex:
        term_postings = entries.filter(col("term") != _WHOLE_TEXT_TERM)
        return TextIndex(term_postings, self._table("terms"), self._table("fields"))

    def _bucket(self) -> Column:
        return pmod(F.hash("term"), lit(self._bucket_count))

    def _publish(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        self._tables[name] = publish(df, f"{self._path}/{name}", partition_by)
        return self._tables[name]

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._spark.read.parquet(f"{self._path}/{name}")
        return self._tables[name]


def _tokenize_fields(
    docs: DataFrame, id_columns: list[str], fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return length ``dl`` and ``tokens`` (plus ``_WHOLE_TEXT_TERM``) per document and field."""
    with_sentinel = when(size("tokens") > 0, array_append("tokens", _WHOLE_TEXT_TERM))
    return (
        docs.unpivot(id_columns, list(fields), "field", "text")
        .select(*id_columns, "field", analyzer.split("text").alias("tokens"))
        .withColumns({"dl": size("tokens"), "tokens": with_sentinel})
    )


def _build_postings(
    tokenized: DataFrame, analyzer: Analyzer, with_positions: bool
) -> DataFrame:
    terms = transform("tokens", analyzer.normalize)
    return postings(tokenized.withColumn("tokens", terms), "tokens", with_positions)


def _build_query_postings(
    queries: QueryTerms, tokenized: DataFrame, analyzer: Analyzer, with_positions: bool
) -> DataFrame:
    query_terms = queries.rows.select(
        explode(array("term", lit(_WHOLE_TEXT_TERM))).alias("term")
    )
    group_columns = tokenized.drop("tokens").columns
    # An inner explode would add a filter on the array, which would tokenize the text a second time.
    entries = (
        tokenized.select(
            *group_columns, posexplode_outer("tokens").alias("pos", "term")
        )
        .withColumn("term", analyzer.normalize(col("term")))
        .join(queries.query_side(query_terms), "term", "left_semi")
        .groupBy(*group_columns, "term")
        .agg(
            count("*").cast("int").alias("tf"),
            sort_array(collect_list("pos")).alias("positions"),
        )
    )
    return entries if with_positions else entries.drop("positions")
