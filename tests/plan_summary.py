"""Inspect a query plan's scans, joins and shuffles to catch problems before running at scale."""

from __future__ import annotations

import contextlib
import io
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

_OPERATOR_PATTERN = re.compile(r"^\(\d+\) (\w+)", re.MULTILINE)
_PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@dataclass(frozen=True)
class PlanSummary:
    """A formatted physical plan, with accessors for the properties that affect scalability."""

    text: str

    @classmethod
    def of(cls, df: DataFrame) -> PlanSummary:
        with contextlib.redirect_stdout(io.StringIO()) as captured:
            df.explain("formatted")
        return cls(captured.getvalue())

    @property
    def operators(self) -> list[str]:
        return _OPERATOR_PATTERN.findall(self.text)

    @property
    def shuffle_count(self) -> int:
        return self.operators.count("Exchange")

    @property
    def has_pairwise_join(self) -> bool:
        """Whether the plan contains a Cartesian product or a broadcast nested loop join."""
        return any(operator in _PAIRWISE_JOINS for operator in self.operators)

    @property
    def pushed_filters(self) -> str:
        return self._scan_property("PushedFilters")

    @property
    def partition_filters(self) -> str:
        return self._scan_property("PartitionFilters")

    @property
    def read_schemas(self) -> str:
        return self._scan_property("ReadSchema")

    def _scan_property(self, name: str) -> str:
        return "\n".join(re.findall(rf"^{name}: (.*)$", self.text, re.MULTILINE))
