"""Test jobs on small synthetic tables with hand-computed expected results."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.documents import trees
from tallyhouse.errors import OutputConflictError
from tallyhouse.jobs.catalog import get_all_jobs
from tallyhouse.operators.buckets import sort_buckets
from tallyhouse.operators.slicing import desc
from tests.plan_summary import PlanSummary
from tests.support import assert_same_rows, collect_rows, utc, write_tables

NEW_YEAR = utc(2026, 1, 1)


def hours_after_new_year(hours):
    return NEW_YEAR + timedelta(hours=hours)


def rows(columns, *values, **constants):
    return [dict(zip(columns.split(), row)) | constants for row in values]


def commands(*lines):
    """Build command log rows, one second apart, from ``COMMAND key [args...]`` lines."""
    parsed = enumerate(map(str.split, lines))
    values = (
        (n, NEW_YEAR + timedelta(seconds=n), *tokens[:2], tokens[2:])
        for n, tokens in parsed
    )
    return rows("seq ts cmd cache_key args", *values)


# Transaction 2 commits before NEW_YEAR, while transaction 1 is still open. Transaction 0 has a
# lower ID but does not log its first row until after NEW_YEAR.
CHANGE_LOG = rows(
    "seq txn ts op row_id old_row new_row",
    (
        10,
        1,
        hours_after_new_year(-5),
        "update",
        1,
        {"username": "ann"},
        {"username": "anne"},
    ),
    (
        11,
        2,
        hours_after_new_year(-4),
        "update",
        2,
        {"username": "bob", "age": 7},
        {"username": "rob"},
    ),
    (
        12,
        2,
        hours_after_new_year(-4),
        "update",
        2,
        {"username": "rob"},
        {"username": "bob"},
    ),
    (13, 2, hours_after_new_year(-3), "commit"),
    (14, 0, hours_after_new_year(1), "insert", 2, None, {"username": "late"}),
    (15, 0, hours_after_new_year(1), "commit"),
    (16, 1, hours_after_new_year(2), "delete", 3),
    (16, 1, hours_after_new_year(2), "delete", 3),
    (17, 1, hours_after_new_year(2), "truncate", 1),
    origin="a",
    table_name="app_users",
)
USERS = rows("user_id username", (1, "ann"), (2, "bob"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables and runs a job on all tables written so far."""

    def run_job(name, tables=(), **parameters):
        return get_all_jobs()[name](
            spark, write_tables(tmp_path, **dict(tables)), **parameters
        )

    return run_job


@pytest.fixture
def users_and_log(tmp_path):
    write_tables(tmp_path, app_users=USERS, change_log=CHANGE_LOG)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def stored(out_dir, table_name, columns):
    table = pq.read_table(f"{out_dir}/{table_name}", columns=columns.split())
    return [tuple(row.values()) for row in table.to_pylist()]


def test_read_view_includes_own_changes_and_excludes_future_changes(run, users_and_log):
    external_view_df = run("users_in_read_view", reader="b:1").select(
        "username", "last_seq"
    )
    assert_same_rows(external_view_df, [("ann", None), ("bob", 12)])
    oldest_txn_view_df = run("users_in_read_view").select("username", "last_seq")
    assert_same_rows(oldest_txn_view_df, [("anne", 10), ("bob", 12)])


def test_long_transactions(run, users_and_log):
    result_df = run("long_transactions", as_of=hours_after_new_year(3)).select(
        "txn", "change_count", "open_seconds"
    )
    assert_same_rows(result_df, [(1, 3, 8 * 3600.0), (2, 2, 3600.0)])


def test_replication_conflicts(run, users_and_log):
    assert_same_rows(
        run("replication_conflicts").drop("origin", "txn", "user_id", "op"),
        [
            (11, "stale_image", None, ["age"]),
            (14, "duplicate_key", 12, []),
            (16, "missing_row", None, []),
        ],
    )


def test_stream_deduplicates_redelivered_changes(run, users_and_log):
    deduplicated_df = run("stream_dedup_changes", batches=9).select("seq")
    assert_same_rows(deduplicated_df, [(seq,) for seq in range(10, 18)])


@pytest.mark.parametrize(
    ("name", "table", "columns", "expected"),
    [
        ("apply_change_log", "unusable_changes", "seq reason", [(17, "unknown_op")]),
        (
            "recover_to_point_in_time",
            "open_transactions",
            "txn began_at",
            [(1, hours_after_new_year(-5))],
        ),
        ("purge_dead_versions", "report", "kept_versions removed_versions", [(3, 1)]),
    ],
)
def test_cdc_jobs_write_side_outputs(
    run, users_and_log, out, name, table, columns, expected
):
    run(name, out_dir=out)
    assert stored(out, table, columns) == expected


def test_consolidated_feed_is_written_in_order(run, out):
    run("consolidate_change_feeds", {"change_log": CHANGE_LOG[::-1]}, out_dir=out)
    assert stored(out, "feed", "position seq") == list(
        enumerate([10, 11, 12, 14, 16], 1)
    )


def test_replica_missing_transactions_are_written_as_ranges(run, out):
    log = rows(
        "seq txn",
        *((n, n) for n in range(1, 8)),
        origin="a",
        op="commit",
        ts=hours_after_new_year(-1),
    )
    stats = rows("host ts executed_set", ("r", NEW_YEAR, "a:1-2:5-6"))
    run(
        "replica_missing_transactions",
        {"change_log": log, "server_stats": stats},
        out_dir=out,
    )
    assert sorted(stored(out, "missing_ranges", "first_txn last_txn")) == [
        (3, 4),
        (7, 7),
    ]


def test_jobs_write_row_counts_and_incomplete_forms(run, out):
    forms = [
        {"username": name, "email": "x@x.test"} for name in ("ann", "cy", "cy", None)
    ]
    arrival_times = [NEW_YEAR] * 3 + [hours_after_new_year(3)]
    tables = {
        "app_users": [USERS[0] | {"status": "active"}, USERS[1]],
        "activity_log": rows(
            "log_id signup received_at",
            *zip(range(4), forms, arrival_times),
            activity_type="signup",
            ts=NEW_YEAR,
        ),
    }
    run("update_users_returning", tables, out_dir=f"{out}/1")
    assert stored(out, "1/report", "updated_rows") == [(1,)]
    run("insert_new_users", out_dir=f"{out}/2")
    assert stored(out, "2/report", "inserted_rows skipped_forms") == [(1, 2)]
    run("upsert_users", out_dir=f"{out}/3")
    assert stored(out, "3/incomplete_forms", "log_id") == [(3,)]
    run("stream_activity_histogram", batches=1, out_dir=f"{out}/4")
    assert stored(out, "4/report", "late_rows") == [(1,)]


def test_reusing_output_dir_for_different_run_raises_conflict(run, users_and_log, out):
    first_run_rows = collect_rows(run("recover_to_point_in_time", out_dir=out))
    assert_same_rows(
        run("recover_to_point_in_time", target=NEW_YEAR, out_dir=out), first_run_rows
    )
    with pytest.raises(OutputConflictError, match="target"):
        run("recover_to_point_in_time", target=hours_after_new_year(5), out_dir=out)
    with pytest.raises(OutputConflictError, match="job"):
        run("revert_changes", out_dir=out)
    with pytest.raises(OutputConflictError, match="change_log"):
        run("recover_to_point_in_time", {"change_log": CHANGE_LOG[:3]}, out_dir=out)


def test_apply_key_changes_swaps_ids_via_temporary_id(run, out):
    product_a = {"product_name": "a"}
    product_b = {"product_name": "b"}
    log = rows(
        "seq op old_id new_id new_row",
        (3, "update", 9, 2, product_a),
        (1, "update", 1, 9, product_a),
        (2, "update", 2, 1, product_b),
        (4, "delete", None, 1),
    )
    products = rows("product_id product_name", (1, "a"), (2, "b"), (3, "c"))
    result_df = run(
        "apply_key_changes", {"products": products, "product_changes": log}, out_dir=out
    )
    expected = [(1, "b", 2, 2), (2, "a", 3, 9), (3, "c", None, None)]
    assert_same_rows(result_df.drop("category", "price", "stock_quantity"), expected)
    split_changes = sorted(stored(out, "split_changes", "seq op row_id"))
    assert len(split_changes) == 6 and split_changes[:2] == [
        (1, "delete", 1),
        (1, "insert", 9),
    ]
    assert stored(out, "unusable_changes", "seq reason") == [(4, "no_old_id")]
    assert_same_rows(
        run("apply_key_changes", {"products": result_df.toArrow().to_pylist()}),
        result_df,
    )


def test_reindex_updates_only_stale_documents_and_is_idempotent(run, out):
    tables = {
        "app_users": USERS,
        "change_log": CHANGE_LOG[:3],
        "shop_orders": rows("order_id user_id", (7, 1), (8, 2), (9, 5)),
        "order_items": rows("item_id order_id product_id quantity", (1, 7, 4, 2)),
        "products": rows("product_id product_name", (4, "mug")),
    }
    expected = [(7, 1, "ann", "anne", None, [(1, "mug", 2, None)])]
    assert_same_rows(run("reindex_stale_documents", tables, out_dir=out), expected)
    assert_same_rows(run("reindex_stale_documents", out_dir=out), expected)
    versions = stored(out, "order_documents", "order_id version")
    assert sorted(versions) == [(7, 0), (7, 1), (8, 0), (9, 0)]


def test_checkpoint_age_and_replica_lag_in_bytes(run):
    samples = rows(
        "host ts source_host written_lsn flushed_lsn checkpoint_lsn",
        (
            "p",
            hours_after_new_year(0),
            None,
            "FFFFFFFF/10",
            "ffffffff/0C",
            "FFFFFFFE/10",
        ),
        ("p", hours_after_new_year(1), None, "broken"),
        ("p", hours_after_new_year(2), None, "FFFFFFFF/1C30", None, "FFFFFFFF/1C31"),
        ("r", hours_after_new_year(1), "p", "FFFFFFFF/11", "FFFFFFFE/0"),
        ("r", hours_after_new_year(-1), "p"),
    )
    assert_same_rows(
        run("checkpoint_age", {"log_positions": samples})
        .filter("host = 'p'")
        .drop("host", "ts"),
        [
            (Decimal(2**32), Decimal(4), True, None, None),
            (Decimal(-1), None, False, Decimal(7200), 1.0),
        ],
    )
    assert_same_rows(
        run("replica_byte_lag").drop("host", "ts", "source_host"),
        [
            (hours_after_new_year(0), Decimal(0), Decimal(2**32 + 16), None, False),
            (None,) * 5,
        ],
    )


def test_buffer_pool_contents(run):
    pages = rows(
        "page_type table_name is_dirty",
        ("blob", "t", True),
        ("blob",),
        (None,),
        host="h",
    )
    assert_same_rows(
        run("buffer_pool_contents", {"buffer_pages": pages}).drop("host", "index_name"),
        [
            ("type", "blob", None, 2, 1, Decimal("0.03"), Decimal("66.67")),
            ("type", None, None, 1, 0, Decimal("0.02"), Decimal("33.33")),
            ("table", None, "t", 1, 1, Decimal("0.02"), Decimal("33.33")),
        ],
    )


def test_sort_buckets_paginates_per_parent_and_globally(spark):
    values = [("x", 1, 30), ("x", 2, 10), ("x", 3, 30), ("x", 4, 5), ("y", 5, 20)]
    buckets_df = spark.createDataFrame(values, "parent string, key int, metric int")
    sort_keys = [desc("metric"), "key"]
    per_parent_df = sort_buckets(
        buckets_df, sort_keys, offset=1, size=2, within=["parent"]
    )
    assert_same_rows(per_parent_df, [("x", 3, 30, 2, 4), ("x", 2, 10, 3, 4)])
    assert_same_rows(
        sort_buckets(buckets_df, sort_keys, offset=2, size=1), [("y", 5, 20, 3, 5)]
    )


def test_orphan_rows_and_orders_of_user_filter_pushdown(spark, run):
    tables = {
        "app_users": USERS,
        "shop_orders": rows("order_id user_id", (7, 1), (8, 5)),
        "order_items": rows(
            "item_id order_id product_id", (1, 7, 4), (2, 7, 3), (3, 9, 4)
        ),
    }
    expected = [
        ("shop_orders", 8, "app_users", 5),
        ("order_items", 3, "shop_orders", 9),
    ]
    assert_same_rows(run("orphan_rows", tables), expected)

    run("orders_of_users")
    user_orders_df = spark.sql("SELECT order_id, product_ids FROM orders_of_user(1)")
    assert (
        PlanSummary.of(user_orders_df).pushed_filters.count("EqualTo(user_id,1)") == 2
    )
    assert_same_rows(user_orders_df, [(7, "4,3")])


def test_routing_by_user_id_causes_shard_skew(run):
    orders = rows("order_id", *((n,) for n in range(50)), user_id=1)
    shard_loads = collect_rows(
        run("shard_routing_skew", {"shop_orders": orders}, shards=4)
    )
    expected = Counter(
        int(hashlib.md5(b"%d" % n).hexdigest()[:8], 16) % 4 for n in range(50)
    )
    assert {
        shard: count for key, shard, count, *_ in shard_loads if key == "order_id"
    } == expected
    assert [row[2:] for row in shard_loads if row[0] == "user_id"] == [(50, 4.0)]


def test_lookalike_usernames(run):
    forms = ({"username": name} for name in ("ÁNN", "anna", None))
    log = rows("log_id signup", *enumerate(forms), activity_type="signup", ts=NEW_YEAR)
    matches_df = run("lookalike_usernames", {"app_users": USERS, "activity_log": log})
    assert_same_rows(matches_df.select("log_id", "user_id"), [(0, 1)])


def test_duplicate_tags_count_once_per_product(run):
    tags = [["eco", "eco", None], ["sale", "eco"], None]
    products = rows(
        "product_id tags", *enumerate(tags), category="mugs", price=Decimal(2)
    )
    top_tags_df = run("top_tags_per_category", {"products": products}).drop(
        "min_price", "max_price"
    )
    assert_same_rows(top_tags_df.drop("category"), [("eco", 1, 2), ("sale", 2, 1)])


def test_write_invalidates_reads_with_same_key_prefix(run):
    log = commands("GET user:1", "GET cart:1", "SET user:2 x")
    result_df = run(
        "prefix_invalidations", {"command_log": [row | {"client_id": 1} for row in log]}
    )
    assert_same_rows(result_df.select("seq", "write_seq"), [(0, 2), (1, None)])


def test_field_inference_handles_deep_nesting_and_huge_numbers(run):
    nested_json = '{"a":' * 20_000 + "true" + "}" * 20_000
    body = f'{{}}\n{nested_json}\n{{}}\n{{"n": {"7" * 4_301}, "x": 1e{"9" * 30}}}'
    files = rows("file_id kind body", (1, "bulk", body))
    fields_df = run("infer_document_fields", {"raw_files": files})
    expected = [(".".join("a" * 20_000), "boolean"), ("n", "long"), ("x", "float")]
    assert_same_rows(fields_df.select("path", "field_type"), expected)


@pytest.mark.parametrize(
    "inner", ["1 2", "NaN", "[] NaN", '"]', "{1: 2}", "-[]", "[}", "]", "["]
)
def test_parse_rejects_deeply_nested_invalid_json(inner):
    assert trees.parse("[" * 20_000 + inner + "]" * 20_000) is trees.INVALID_JSON
