"""An inverted index maintained from a stream of bulk request files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.documents.store import WRITE_ORDER, live_writes
from tallyhouse.functions import json_values as js
from tallyhouse.functions.text import STANDARD
from tallyhouse.plans.lineage import materialize
from tallyhouse.search.analysis import postings
from tallyhouse.sources.batches import MergeOnReadTable
from tallyhouse.sources.bulk_files import parse_index_requests

_VERSION_COLUMNS = ["file_id", "line_no"]
_VERSION_SCHEMA = """
    dataset string, given_id string, received_at timestamp, file_id bigint, line_no int"""
_POSTING_SCHEMA = """
    dataset string, term string, file_id bigint, line_no int, tf int, batch_id bigint"""


class StreamingSearchIndex:
    """Postings for the JSON text field ``field``, written once per document version.

    Each batch indexes only its own documents. Superseded versions are filtered out at read time
    by a join with the live versions table. Compaction removes their postings every
    ``compact_every`` batches, so reads filter out at most that many batches of stale postings.
    """

    def __init__(
        self, spark: SparkSession, path: str, field: str, compact_every: int = 16
    ) -> None:
        self._field = field
        self._postings = MergeOnReadTable(
            spark,
            f"{path}/postings",
            _POSTING_SCHEMA,
            lambda df: df,
            compact_every,
            self._kept,
        )
        self._versions = MergeOnReadTable(
            spark, f"{path}/versions", _VERSION_SCHEMA, live_writes
        )

    def process(self, files: DataFrame, batch_id: int) -> None:
        text = js.as_string(js.member("content", self._field))
        writes = materialize(
            parse_index_requests(files)
            .filter(col("problem").isNull())
            .select(
                "dataset", "given_id", *WRITE_ORDER, STANDARD.terms(text).alias("terms")
            )
        )
        # Write versions last so that readers never see a live version without its postings.
        new_postings = postings(writes, "terms").withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        self._postings.append(batch_id, new_postings.sortWithinPartitions("term"))
        self._versions.append(batch_id, writes.drop("terms"))

    def postings(self) -> DataFrame:
        """Return the postings of live documents, with their ``given_id``."""
        live_versions = self._versions.read().select(*_VERSION_COLUMNS, "given_id")
        return (
            self._postings.read().join(live_versions, _VERSION_COLUMNS).drop("batch_id")
        )

    def term_statistics(self) -> DataFrame:
        """Return statistics over live documents for each ``dataset`` and ``term``.

        ``df`` is the document frequency and ``ttf`` is the total term frequency.
        """
        by_term = self.postings().groupBy("dataset", "term")
        return by_term.agg(count("*").alias("df"), F.sum("tf").alias("ttf"))

    def _kept(self, postings_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the postings from this batch and from versions that were live before it."""
        is_new = col("batch_id") == batch_id
        live_postings = postings_df.filter(~is_new).join(
            self._versions.read(before=batch_id), _VERSION_COLUMNS, "semi"
        )
        return (
            postings_df.filter(is_new)
            .unionByName(live_postings)
            .sortWithinPartitions("term")
        )
