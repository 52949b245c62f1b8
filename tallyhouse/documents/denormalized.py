"""A document store with a denormalized column that can be refreshed from its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.slicing import desc
from tallyhouse.operators.windows import first_per_group
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.batches import BatchTable


class DenormalizedStore:
    """Stores an initial snapshot plus one batch of full replacement documents per refresh.

    Each document has a ``version`` and keeps its previous value in ``old_<denormalized_column>``.
    """

    def __init__(
        self, path: str, snapshot: DataFrame, id_column: str, denormalized_column: str
    ) -> None:
        """Open the store at ``path``, initializing it from ``snapshot`` if it is new."""
        self._id = id_column
        self._copied = denormalized_column
        typed_null = lit(None).cast(snapshot.schema[denormalized_column].dataType)
        initial_batch = snapshot.withColumns(
            {f"old_{denormalized_column}": typed_null, "version": lit(0)}
        )
        self._versions = BatchTable(
            initial_batch.sparkSession, path, initial_batch.schema
        )
        self._first = self._versions.append(0, initial_batch)

    def read(self) -> DataFrame:
        """Return exactly one row per document: its latest version."""
        updates = self.replacements()
        return self._first.join(updates, self._id, "left_anti").unionByName(updates)

    def replacements(self) -> DataFrame:
        """Return the latest version of each document updated since the initial snapshot."""
        updates = self._versions.read_batches(self._versions.batch_ids()[1:])
        return first_per_group(updates, [self._id], [desc("version")])

    def refresh(self, source: DataFrame) -> None:
        """Write new versions of the documents whose denormalized value differs from ``source``.

        ``source`` must contain the denormalized column. Its other columns form the join key, which
        must be unique. Unmatched documents are unchanged. Nothing is written if none are stale.
        """
        join_keys = source.drop(self._copied).columns
        current_values = source.withColumnRenamed(self._copied, "_current")
        joined = salted_join(
            self.read(),
            current_values,
            join_keys,
            spread_by=self._id,
            keys_like=self._first,
        )
        stale = materialize(
            joined.filter(~col(self._copied).eqNullSafe(col("_current")))
        )
        if not stale.isEmpty():
            version = self._versions.next_batch_id()
            updated_columns = {
                f"old_{self._copied}": col(self._copied),
                self._copied: col("_current"),
                "version": lit(version),
            }
            self._versions.append(version, stale.withColumns(updated_columns))
