"""Tests for the stored search index, scoring and matching operators."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from tallyhouse.functions.text import STANDARD
from tallyhouse.jobs.search.ranked import (
    batch_match_search,
    bool_search,
    phrase_search,
    search_catalogue,
    search_stored_index,
)
from tallyhouse.search.analysis import postings
from tallyhouse.search.index import StoredIndex
from tests.plan_summary import PlanSummary
from tests.support import assert_same_rows, write_tables

TEXTS = [
    "oak a b c d e f g h",
    "Oak a b c d e f",
    "a b, OAK c d e",
    "a a a b c d e",
    "?!",
    None,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")


@pytest.fixture(scope="module")
def stored_index(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    StoredIndex.build(docs, ["text"], path, term_buckets=7)
    return StoredIndex(spark, path)


def create_searches_df(spark, *queries):
    return spark.createDataFrame(
        list(enumerate(queries)), "search_id bigint, query_text string"
    )


def test_postings_require_no_shuffle(docs):
    terms_df = docs.select("doc_id", STANDARD.terms("text").alias("terms"))
    assert (
        PlanSummary.of(postings(terms_df, "terms", with_positions=True)).shuffle_count
        == 0
    )


def test_term_vectors_for_selected_documents(stored_index):
    vectors_df = (
        stored_index.of_documents([3]).term_vectors().filter("term IN ('a', 'oak')")
    )
    assert "EqualTo(doc_id,3)" in PlanSummary.of(vectors_df).pushed_filters
    assert_same_rows(
        vectors_df.select("term", "positions", "df", "ttf"), [("a", [0, 1, 2], 4, 6)]
    )


def test_stored_index_search_prunes_partitions_in_new_session(spark, tmp_path):
    products = [
        {
            "product_id": n,
            "product_name": f"item {n}",
            "description": text,
            "price": Decimal(n),
        }
        for n, text in enumerate(TEXTS)
    ]
    input_dir = write_tables(tmp_path, products=products, saved_searches=[])
    assert search_stored_index(spark, input_dir, out_dir=f"{input_dir}/out").isEmpty()

    new_session = spark.newSession()
    index = StoredIndex(new_session, f"{input_dir}/out/product_index")
    hits_df = search_catalogue(index, create_searches_df(new_session, "oak"))
    plan = PlanSummary.of(hits_df)
    assert (
        "term_bucket" in plan.partition_filters
        and "EqualTo(term,oak)" in plan.pushed_filters
    )
    assert all("/product_index/" in path for path in hits_df.inputFiles())
    top_hit_df = hits_df.filter("rank = 1").drop("search_id", "rank")
    assert_same_rows(top_hit_df, [(2, 0.383741, 3, "item 2", None, Decimal(2))])


@pytest.mark.parametrize("search", [batch_match_search, phrase_search])
def test_top_hits_and_hit_count_share_one_shuffle(spark, sample_dir, search):
    result_df = search(spark, sample_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    hit_shuffles = re.findall(r".*hashpartitioning\(search_id\S+ doc_id", plan)
    assert sorted("ReusedExchange" in shuffle for shuffle in hit_shuffles) == [
        False,
        True,
    ]


def test_filter_only_searches_apply_exclusions_before_limit(spark, tmp_path):
    edge_cases = {40: -(2**63), 41: -1, 42: 2**63 - 1, 43: None}
    products = [
        {
            "product_id": n,
            "description": "bad" if n < 38 else "",
            "view_count": edge_cases.get(n, n),
        }
        for n in range(44)
    ]
    view_thresholds = [None, -(2**63), -1, 39, 2**63 - 1]
    searches = [
        {"search_id": n, "kind": "bool", "must_not_text": "bad", "min_views": min_views}
        for n, min_views in enumerate(view_thresholds)
    ]
    input_dir = write_tables(tmp_path, products=products, saved_searches=searches)
    top_ids = [[38, 39, 40], [38, 39, 40], [38, 39, 41], [39, 42], [42]]
    hits = [
        (n, hit, rank, 0.0)
        for n, ids in enumerate(top_ids)
        for rank, hit in enumerate(ids, 1)
    ]
    assert_same_rows(bool_search(spark, input_dir, size=3), hits)


def holds(document, fragment):
    match document, fragment:
        case dict(), dict():
            return fragment.keys() <= document.keys() and all(
                holds(document[k], fragment[k]) for k in fragment
            )
        case list(), list():
            return all(
                any(holds(item, required) for item in document) for required in fragment
            )
    return type(document) is type(fragment) and document == fragment


def passes(product, search):
    if not set(search["tags"] or []) - {None} <= set(product["tags"] or []):
        return False
    try:
        texts = product["attributes"], search["fragment"]
        return texts[1] is None or holds(
            *(json.loads(text, parse_int=float) for text in texts)
        )
    except (TypeError, ValueError):
        return False
