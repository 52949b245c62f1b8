"""Tests that sliced windows, joins and paging match naive results and spread work across tasks."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from tallyhouse.operators import windows
from tallyhouse.operators.joins import lookup_join, salted_join, tiled_join
from tallyhouse.operators.ordered_joins import (
    asof_join,
    overlap_join,
    overlap_self_join,
)
from tallyhouse.operators.paging import paginate, get_page_after
from tallyhouse.operators.slicing import (
    SLICE_COLUMN,
    SortKey,
    desc,
    slice_groups,
    to_sort_columns,
)
from tests.plan_summary import PlanSummary
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    scores = [None, float("nan"), float("-inf"), -0.0, 0.0, 1.5, 2.5]
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            rng.choice(scores),
            rng.choice([None, "", "a", "B", "é", "🙂", '"']),
            rng.choice([None, *range(9)]),
        )
        for row_id in range(400)
    ]
    return spark.createDataFrame(
        rows, "id bigint, key string, score double, name string, x bigint"
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    "order",
    [["id"], [desc("score"), "id"], [SortKey("name", nulls_last=False), desc("id")]],
)
def test_sliced_windows_match_native_windows(skewed, as_if_large, keys, order):
    x = col("x")
    sliced_df = windows.with_windows(
        skewed,
        keys,
        order,
        number=windows.row_number(),
        total=windows.running_sum(x),
        highest=windows.running_max(struct(x, "id")),
        lowest=windows.running_min(x),
        far_back=windows.lag(x, 40),
        next=windows.lead(x, 2),
        mean=windows.moving_average(x, 3),
    )
    window = Window.partitionBy(*keys).orderBy(to_sort_columns(order))
    exprs = [row_number(), F.sum(x), F.max(struct(x, "id")), F.min(x)]
    exprs += [lag(x, 40), lead(x, 2)]
    expected_cols = [e.over(window) for e in exprs] + [
        avg(x).over(window.rowsBetween(-2, 0))
    ]
    assert slice_groups(skewed, keys, order).cut_count > 0
    assert_same_rows(sliced_df, skewed.select("*", *expected_cols))


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(300_000).selectExpr(
        "id * id AS position", "if(id % 3 = 0, -1, id) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        sizes_df = (
            slice_groups(df, ["key"], ["position"])
            .rows.groupBy("key", SLICE_COLUMN)
            .count()
        )
    assert sizes_df.agg(F.max("count")).first()[0] < 300_000 / 50


def test_global_row_number_shuffles_rows_once_into_balanced_partitions(spark):
    numbered_df = windows.with_windows(
        spark.range(80_000), [], [desc("id")], n=windows.row_number()
    )
    assert (
        PlanSummary.of(numbered_df).text.count("hashpartitioning(_slice") == 1
    ), "only the totals"
    partition_sizes_df = (
        numbered_df.filter("n + id = 80000").groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in collect_rows(partition_sizes_df)]
    assert sum(sizes) == 80_000 and max(sizes) < 20_000


def test_rank_with_many_ties(skewed, as_if_large):
    ranked_df = windows.with_rank(skewed, ["key"], [desc("x")], "rank")
    window = Window.partitionBy("key").orderBy(desc_nulls_last("x"))
    assert_same_rows(ranked_df, skewed.withColumn("rank", F.rank().over(window)))


def test_top_per_group_applies_limit_before_shuffle(skewed):
    operators = PlanSummary.of(
        windows.top_per_group(skewed, ["key"], ["id"], 3)
    ).operators
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_top_per_group_above_window_group_limit_threshold(spark, as_if_large):
    top_df = windows.top_per_group(
        spark.range(3_000), [], [desc("id")], 1_500, rank="rank"
    )
    assert_same_rows(top_df, [(3_000 - rank, rank) for rank in range(1, 1_501)])


@pytest.mark.parametrize(
    ("forward", "inclusive", "comparison"),
    [(False, True, "<="), (False, False, "<"), (True, True, ">="), (True, False, ">")],
)
def test_asof_join_matches_naive_range_join(
    skewed, as_if_large, forward, inclusive, comparison
):
    probes_df = skewed.select("id", "key", "x")
    events_df = skewed.filter("name = 'a'").select("key", "x", col("id").alias("event"))
    pairs_df = probes_df.alias("p").join(
        events_df.alias("e"), expr(f"p.key <=> e.key AND e.x {comparison} p.x"), "left"
    )
    joined_df = asof_join(
        probes_df,
        events_df,
        ["key"],
        "x",
        "event",
        forward=forward,
        inclusive=inclusive,
    )
    assert_same_rows(
        joined_df.select("id", "event"), pairs_df.groupBy("id").agg(F.max("event"))
    )


def generate_random_intervals(seed):
    rng = random.Random(seed)
    bounds = [None, *range(12)]
    return [(i, rng.choice([1, 1, 2]), *rng.choices(bounds, k=2)) for i in range(150)]


def intervals_overlap(a, b):
    def to_point_set(row):
        return set(
            range(-1 if row[2] is None else row[2], 13 if row[3] is None else row[3])
        )

    return a[1] == b[1] and bool(to_point_set(a) & to_point_set(b))


def test_overlap_joins_match_brute_force(spark, as_if_large):
    rows = generate_random_intervals(1), generate_random_intervals(2)
    left_df, right_df = (
        spark.createDataFrame(side, "id int, key int, lo int, hi int") for side in rows
    )
    for joined_df, pairs in [
        (overlap_join(left_df, right_df, ["key"]), itertools.product(*rows)),
        (overlap_self_join(left_df, ["key"], "id"), itertools.combinations(rows[0], 2)),
    ]:
        expected = [(a[0], b[0]) for a, b in pairs if intervals_overlap(a, b)]
        assert_same_rows(joined_df.select("left.id", "right.id"), expected)


def test_tiled_join_distributes_hot_key_across_tasks(spark, as_if_large):
    left_df = spark.range(90).selectExpr("if(id < 60, 0, id) AS key", "id AS a")
    right_df = spark.range(70).selectExpr("if(id < 50, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 60 * 50 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_across_tasks(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id DIV 4 END AS key"
    df = spark.range(20_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 5_000, 2).selectExpr("id AS key", "-id AS payload")
    joined_df = salted_join(df, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large):
    df = spark.range(2_000).selectExpr("int(id % 2) AS key", "id")
    lookup_df = spark.range(2).toDF("key")
    assert salted_join(df, lookup_df, ["key"], spread_by="id").count() == 2_000


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, as_if_large):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in PlanSummary.of(joined_df).text


def test_every_page_can_be_refetched_from_its_cursor(skewed, as_if_large):
    keys = ["key", "name"]
    df = skewed.select(keys).dropna().distinct()
    paged_rows = collect_rows(
        paginate(df, keys, 25, cursor="after").orderBy("page_no", "position")
    )
    assert len(paged_rows) == df.count()
    for _, page in itertools.groupby(paged_rows, key=lambda row: row[3]):
        page = list(page)
        cursor = page[-1][2] and list(page[-1][2].values())
        assert collect_rows(get_page_after(df, keys, cursor, 25)) == [
            row[:2] for row in page
        ]
