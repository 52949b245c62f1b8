"""Tests for loading and modifying shop tables: written output and idempotency."""

from __future__ import annotations

import hashlib
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.jobs.shop import instalments, loading, reports, signups
from tallyhouse.jobs.shop.order_documents import denormalize_order_documents
from tallyhouse.operators.table_changes import TableRules, update_where
from tallyhouse.sources.tables import load_table
from tests.plan_summary import PlanSummary
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
    write_tables,
)


def test_load_shop_database_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_rows(
        loading.load_shop_database(spark, awkward_dir, out_dir=str(tmp_path))
    )
    assert_same_rows(
        loading.load_shop_database(spark, awkward_dir, out_dir=str(tmp_path)), first_run
    )
    stored_df = spark.read.parquet(str(tmp_path / "shop_orders"))
    assert_same_rows(
        stored_df.drop("outcome"), load_table(spark, awkward_dir, "shop_orders")
    )


@pytest.mark.parametrize("merge", [signups.upsert_users, signups.insert_new_users])
def test_signup_merge_is_idempotent(spark, awkward_dir, tmp_path, merge):
    merge(spark, awkward_dir, out_dir=str(tmp_path / "once"))
    merged_df = spark.read.parquet(str(tmp_path / "once" / "app_users"))
    assert merged_df.dtypes == load_table(spark, awkward_dir, "app_users").dtypes
    log = read_rows(awkward_dir, "activity_log")
    merged_dir = write_tables(
        tmp_path, app_users=merged_df.toArrow().to_pylist(), activity_log=log
    )
    merge(spark, merged_dir, out_dir=str(tmp_path / "twice"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "twice" / "app_users")), merged_df
    )


def test_update_where_uses_original_values_and_skips_null_condition(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 5, 6)], "id int, a int, b int")
    assignments = {"a": col("b"), "b": col("a")}
    change = update_where(df, col("id") > 0, assignments, TableRules("id"))
    assert_same_rows(change.next_state, [(1, 3, 2), (None, 5, 6)])


def test_cascade_delete_accounts_for_all_input_rows(spark, awkward_dir, tmp_path):
    deleted_df = loading.delete_users_cascade(spark, awkward_dir, out_dir=str(tmp_path))
    primary_keys = {
        "app_users": "user_id",
        "shop_orders": "order_id",
        "order_items": "item_id",
    }
    for table, key in primary_keys.items():
        deleted_ids_df = deleted_df.filter(col("table_name") == table).select("row_id")
        remaining_df = spark.read.parquet(str(tmp_path / table)).select(key)
        assert_same_rows(
            remaining_df.union(deleted_ids_df),
            load_table(spark, awkward_dir, table).select(key),
        )


def test_seed_users_do_not_depend_on_partitioning(spark, sample_dir):
    user_ids = [user["user_id"] for user in read_rows(sample_dir, "app_users")]
    seed_users = collect_rows(loading.generate_seed_users(spark, sample_dir))
    expected = [
        (
            max(user_ids) + i,
            f"user_{i}",
            hashlib.md5(f"user_{i}".encode()).hexdigest() + "@seed.example",
            date(2024, 1, 1) + timedelta(days=(i - 1) % 366),
        )
        for i in range(1, 10 * len(user_ids) + 1)
    ]
    assert_same_rows([row[:4] for row in seed_users], expected)
    ages = Counter(row[4] for row in seed_users)
    assert sorted(ages) == list(range(18, 81)) and max(ages.values()) < 2 * min(
        ages.values()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_same_rows(loading.generate_seed_users(spark, sample_dir), seed_users)


def test_orders_above_nesting_limit_are_quarantined(spark, awkward_dir, tmp_path):
    item_counts = Counter(
        item["order_id"] for item in read_rows(awkward_dir, "order_items")
    )
    (largest_id, item_count), (_, limit) = item_counts.most_common(2)
    nested_df = denormalize_order_documents(
        spark, awkward_dir, nesting_limit=limit, out_dir=str(tmp_path)
    )
    assert nested_df.count() == len(read_rows(awkward_dir, "shop_orders")) - 1
    quarantined_df = spark.read.parquet(
        str(tmp_path / "order_documents" / "outcome=too_many_items")
    )
    assert_same_rows(
        quarantined_df.select("order_id", "excess_children"), [(largest_id, item_count)]
    )


def test_orders_of_user_table_function_pushes_down_user_filter(
    spark, awkward_dir, as_if_large
):
    all_orders_df = reports.orders_of_users(spark, awkward_dir)
    user_orders_df = spark.sql("SELECT * FROM orders_of_user(1)")
    assert "EqualTo(user_id,1)" in PlanSummary.of(user_orders_df).pushed_filters
    assert_same_rows(user_orders_df, all_orders_df.filter("user_id = 1"))


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = PlanSummary.of(reports.active_user_large_orders(spark, sample_dir))
    assert "GreaterThan(total_amount,100" in plan.pushed_filters
    assert "EqualTo(status,active)" in plan.pushed_filters
    assert "email" not in plan.read_schemas and "order_date" not in plan.read_schemas


def test_payment_schedule_from_user_defined_functions(spark, data_dir):
    cents_by_month = defaultdict(list)
    for order in read_rows(data_dir, "shop_orders"):
        cents, order_date = int(order["total_amount"] * 100), order["order_date"]
        num_payments = next((n for n in range(1, 6) if cents <= n * 50_000), 6)
        for offset in range(num_payments):
            month_index = (
                order_date and order_date.year * 12 + order_date.month - 1 + offset
            )
            month = order_date and date(month_index // 12, month_index % 12 + 1, 1)
            cents_by_month[month].append(
                cents // num_payments + (0 if offset else cents % num_payments)
            )

    schedule = collect_rows(instalments.custom_function_jobs(spark, data_dir))
    expected = [
        (month, len(amounts), Decimal(sum(amounts)) / 100)
        for month, amounts in cents_by_month.items()
    ]
    assert_same_rows([row[:3] for row in schedule], expected)
    for month, _, _, actual_mean in schedule:
        positive_amounts = [cents / 100 for cents in cents_by_month[month] if cents > 0]
        expected_mean = (
            statistics.geometric_mean(positive_amounts) if positive_amounts else None
        )
        assert actual_mean == pytest.approx(expected_mean, abs=0.0051)
