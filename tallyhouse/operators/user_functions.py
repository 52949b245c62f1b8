"""User-defined Python aggregates that support partial aggregation before the shuffle.

Spark's own Python aggregates process each entire group in one task. That is unnecessary when the
state is a few sums: a pandas UDF maps batches of rows to additive terms, and Spark sums them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, pandas_udf, struct


@dataclass(frozen=True)
class SummingAggregate:
    """An aggregate with two vectorized steps: ``to_terms`` maps values to the double columns
    named in ``terms``, and ``finish`` maps their sums to a result of type ``returns``.
    """

    name: str
    terms: Sequence[str]
    to_terms: Callable[[pd.Series], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.Series]
    returns: str = "double"

    def register(self, spark: SparkSession) -> None:
        """Register both steps as pandas UDFs named ``<name>_terms`` and ``<name>_finish``."""
        term_schema = ", ".join(f"{term} double" for term in self.terms)
        spark.udf.register(f"{self.name}_terms", pandas_udf(self.to_terms, term_schema))
        spark.udf.register(f"{self.name}_finish", pandas_udf(self.finish, self.returns))

    def __call__(self, value: Column) -> Column:
        """Apply the registered aggregate to ``value``, for use in ``agg``."""
        terms = call_function(f"{self.name}_terms", value)
        sums = struct(*(F.sum(terms[term]).alias(term) for term in self.terms))
        return call_function(f"{self.name}_finish", sums)
