"""Test that approximate aggregates stay within their error bounds and other columns are exact."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.jobs.activity.reports import activity_rollup
from tallyhouse.jobs.fleet.statements import latency_percentile_alerts
from tallyhouse.jobs.shop.profiles import NUMERIC_COLUMNS, column_histograms
from tallyhouse.jobs.shop.sales import approx_unique_customers
from tallyhouse.operators.summaries import approx_distinct
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

EXACT_MONTHLY_SQL = """
    SELECT date_trunc('month', activity_date)::DATE, activity_type, count(*), sum(points),
           min(points), max(points), count(DISTINCT user_id)
    FROM (SELECT DISTINCT * FROM activity_log) GROUP BY ALL"""


def assert_last_column_approx_equal(result_df, exact_rows):
    exact_by_key = {row[:-1]: row[-1] for row in exact_rows}
    approx_rows = collect_rows(result_df)
    assert_same_rows([row[:-1] for row in approx_rows], exact_by_key)
    for row in approx_rows:
        assert row[-1] == pytest.approx(exact_by_key[row[:-1]], rel=0.06, abs=2)


def is_approx_quantile(estimate, values, quantile, tolerance):
    min_rank = sum(value < estimate for value in values) / len(values)
    max_rank = sum(value <= estimate for value in values) / len(values)
    return (
        estimate in values
        and min_rank <= quantile + tolerance
        and max_rank >= quantile - tolerance
    )


def test_approx_unique_customers_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        """SELECT category, count(*), count(DISTINCT user_id)
           FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
           WHERE category IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    assert_last_column_approx_equal(
        approx_unique_customers(spark, data_dir), exact_rows
    )


def test_approx_distinct_within_three_percent_at_high_cardinality(spark):
    estimate = spark.range(3_000_000).agg(approx_distinct("id")).first()[0]
    assert abs(estimate - 3_000_000) < 90_000


def test_monthly_rollup_within_tolerance(spark, data_dir):
    assert_last_column_approx_equal(
        activity_rollup(spark, data_dir), run_sql(EXACT_MONTHLY_SQL, data_dir)[1]
    )


def test_rollup_merges_overlapping_batches_incrementally(
    spark, awkward_dir, tmp_path_factory
):
    log_rows = read_rows(awkward_dir, "activity_log")
    out_dir = str(tmp_path_factory.mktemp("rollup"))
    batches = [log_rows[:400], log_rows[400:]]
    assert {row["log_id"] for row in batches[0]} & {row["log_id"] for row in batches[1]}
    for batch_id, rows in enumerate(batches):
        batch_dir = write_tables(tmp_path_factory.mktemp("load"), activity_log=rows)
        monthly_df = activity_rollup(
            spark, batch_dir, load_number=batch_id, out_dir=out_dir
        )
    assert_last_column_approx_equal(
        monthly_df, run_sql(EXACT_MONTHLY_SQL, awkward_dir)[1]
    )


def test_histograms_within_tolerance(spark, data_dir):
    result = sorted(collect_rows(column_histograms(spark, data_dir)))
    assert len(result) == 40
    for table, columns in NUMERIC_COLUMNS.items():
        for column in columns:
            raw_values = [row[column] for row in read_rows(data_dir, table)]
            values = sorted(value for value in raw_values if value is not None)
            mode = Counter(values).most_common(1)[0][0]
            rows = [row for row in result if row[0] == column]
            bounds = [row[2] for row in rows]
            assert {row[3:] for row in rows} == {
                (len(values), raw_values.count(None), mode)
            }
            assert bounds == sorted(bounds) and bounds[-1] == values[-1]
            assert all(
                is_approx_quantile(row[2], values, row[1] / 10, 0.01) for row in rows
            )


def test_latency_percentiles_within_tolerance(spark, data_dir):
    _, groups = run_sql(
        """SELECT (ts AT TIME ZONE 'UTC')::DATE, table_name, list(elapsed_us)
           FROM statement_log WHERE elapsed_us IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    latencies = {(day, table): values for day, table, values in groups}
    result = collect_rows(latency_percentile_alerts(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(*k, len(v), max(v)) for k, v in latencies.items()],
    )
    for day, table, _, _, p50, p99, severity in result:
        assert is_approx_quantile(p50, latencies[day, table], 0.5, 0.001)
        assert is_approx_quantile(p99, latencies[day, table], 0.99, 0.001)
        assert severity == (
            "critical" if p99 > 5e6 else "warning" if p99 > 1e6 else "ok"
        )
