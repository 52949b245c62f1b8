"""Build a payment schedule using a UDTF, a scalar UDF and a user-defined aggregate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrow_udtf,
    call_function,
    col,
    count,
    pandas_udf,
    trunc,
)

from tallyhouse.functions.dates import utc_date
from tallyhouse.jobs.common import job
from tallyhouse.operators.user_functions import SummingAggregate
from tallyhouse.sources.tables import load_table

TARGET_INSTALMENT_CENTS = 50_000
MAX_INSTALMENTS = 6


def instalment_count(cents: pd.Series) -> pd.Series:
    """Return the number of monthly instalments for each amount (scalar UDF)."""
    return (-(-cents // TARGET_INSTALMENT_CENTS)).clip(1, MAX_INSTALMENTS)


class SplitInstalments:
    """UDTF that splits ``cents`` into ``parts`` payments, adding the remainder to the first."""

    def eval(self, orders: pa.RecordBatch) -> Iterator[pa.Table]:
        cents = orders["cents"].to_numpy()
        counts = orders["parts"].to_numpy()
        order_idx = np.repeat(np.arange(len(counts)), counts)
        month_offset = (
            np.arange(len(order_idx)) - (np.cumsum(counts) - counts)[order_idx]
        )
        base_cents, remainder_cents = np.divmod(cents, counts)
        yield pa.table(
            {
                "order_month": orders["order_month"].take(order_idx),
                "months_later": month_offset.astype(np.int32),
                "cents": base_cents[order_idx]
                + remainder_cents[order_idx] * (month_offset == 0),
            }
        )


def _compute_log_terms(values: pd.Series) -> pd.DataFrame:
    is_positive = values > 0
    return pd.DataFrame(
        {"log": np.log(values.where(is_positive, 1)), "count": is_positive * 1.0}
    )


def _geometric_mean_from_sums(sums: pd.DataFrame) -> pd.Series:
    return np.exp(sums["log"] / sums["count"])


#: Aggregate function that returns the geometric mean of positive values, or null if there are none.
geometric_mean = SummingAggregate(
    "geometric_mean", ["log", "count"], _compute_log_terms, _geometric_mean_from_sums
)


def register_functions(spark: SparkSession) -> None:
    """Register this module's UDFs so they can be called by name, including from SQL."""
    spark.udf.register("instalment_count", pandas_udf(instalment_count, "bigint"))
    payment_schema = "order_month date, months_later int, cents bigint"
    spark.udtf.register(
        "instalments", arrow_udtf(SplitInstalments, returnType=payment_schema)
    )
    geometric_mean.register(spark)


@job
def custom_function_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payments due each month, assuming every order is paid in instalments.

    Returns the payment count, the total due and the geometric mean as the typical payment.
    Orders without a date are grouped under a null month, so the totals reconcile with all orders.
    """
    register_functions(spark)
    cents = (col("total_amount") * 100).cast("bigint")
    orders = load_table(spark, data_dir, "shop_orders").select(
        trunc(utc_date("order_date"), "month").alias("order_month"),
        cents.alias("cents"),
        call_function("instalment_count", cents).alias("parts"),
    )
    payments = spark.sql("SELECT * FROM instalments(TABLE({orders}))", orders=orders)
    return payments.groupBy(
        add_months("order_month", "months_later").alias("due_month")
    ).agg(
        count("*").alias("payment_count"),
        (F.sum("cents").cast("decimal(20,0)") / 100)
        .cast("decimal(20,2)")
        .alias("amount_due"),
        F.round(geometric_mean(col("cents") / 100), 2).alias("typical_payment"),
    )
