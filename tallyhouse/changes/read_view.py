"""MVCC read views: database snapshots defined by transaction numbers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tallyhouse.changes.log import TRANSACTION_KEY
from tallyhouse.operators.joins import salted_join


@dataclass(frozen=True)
class ReadView:
    """A snapshot of the transactions up to each origin's ``highest_txn``, except ``in_flight``."""

    #: High-water mark per origin, with columns ``origin`` and ``highest_txn``.
    limits: DataFrame
    #: Uncommitted transactions, with columns ``origin`` and ``txn``.
    in_flight: DataFrame
    #: The reader's own (origin, txn), whose changes are always visible.
    own: tuple[str, int] | None = None

    @classmethod
    def opened_at(
        cls, log: DataFrame, as_of: datetime, own: tuple[str, int] | None = None
    ) -> ReadView:
        """Reconstruct the read view at ``as_of``.

        Transaction numbers are assigned in order, so a transaction below ``highest_txn`` is in
        flight until it commits, even if it has not logged anything yet.
        """
        is_logged = col("ts") <= as_of
        limits = (
            log.filter(is_logged)
            .groupBy("origin")
            .agg(F.max("txn").alias("highest_txn"))
        )
        is_committed = bool_or(is_logged & (col("op") == "commit")).alias("is_done")
        return cls(
            limits,
            log.groupBy(*TRANSACTION_KEY).agg(is_committed).filter("NOT is_done"),
            own,
        )

    def visible(self, changes: DataFrame) -> DataFrame:
        """Return the ``changes`` visible in this view. The input does not need commit rows."""
        in_flight_txns = self.in_flight.select(
            *TRANSACTION_KEY, lit(True).alias("_in_flight")
        )
        joined = changes
        for lookup, join_keys in [
            (self.limits, ["origin"]),
            (in_flight_txns, TRANSACTION_KEY),
        ]:
            joined = salted_join(
                joined, lookup, join_keys, "left", spread_by="seq", keys_like=changes
            )
        is_visible = (col("txn") <= col("highest_txn")) & col("_in_flight").isNull()
        if self.own is not None:
            is_visible |= (col("origin") == self.own[0]) & (col("txn") == self.own[1])
        return joined.filter(is_visible).select(changes.columns)
