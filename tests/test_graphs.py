"""Test reachability and cycle detection against a pure-Python breadth-first search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.jobs.activity.followers import follower_reach
from tallyhouse.monitoring.locks import find_deadlocks
from tallyhouse.operators import cycles
from tallyhouse.operators.cycles import (
    MAX_EDGES_PER_TASK_SETTING,
    find_cyclic_components,
)
from tallyhouse.operators.graphs import breadth_first_search
from tallyhouse.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
    utc,
    write_tables,
)


def compute_bfs_levels(root, edges):
    visited, frontier, depth = {root: (0, None)}, {root}, 0
    while frontier:
        depth += 1
        frontier_edges = sorted(
            (a, b) for a, b in edges if a in frontier and b not in visited
        )
        for parent, node in frontier_edges:
            visited.setdefault(node, (depth, parent))
        frontier = {node for _, node in frontier_edges}
    return visited


def test_follower_reach_matches_bfs_from_most_followed_user(spark, data_dir):
    edges = {
        (row["followed_id"], row["user_id"])
        for row in read_rows(data_dir, "activity_log")
        if row["activity_type"] == "follow"
        and row["followed_id"] not in (None, row["user_id"])
    }
    root = Counter(sorted(followed_id for followed_id, _ in edges)).most_common(1)[0][0]
    expected = [
        (node, *depth_and_parent)
        for node, depth_and_parent in compute_bfs_levels(root, edges).items()
    ]
    assert_same_rows(follower_reach(spark, data_dir), expected)


def test_bfs_visits_every_node_in_long_cycle(spark):
    cycle_df = spark.range(45).selectExpr("id AS src", "(id + 1) % 45 AS dst")
    visited_df = breadth_first_search(cycle_df, spark.range(1).toDF("node"))
    assert_same_rows(
        visited_df, [(node, node, node - 1 if node else None) for node in range(45)]
    )


@pytest.mark.parametrize("edges_per_task", [10, 1_000])
def test_task_local_and_join_based_components_match_reference(spark, edges_per_task):
    rng = random.Random(4)
    cycle_edges = [(100 + i, 100 + (i + 1) % 60) for i in range(60)]
    extra_edges = [(200 + i, 201 + i) for i in range(30)] + [
        (230, 100),
        (130, 0),
        (7, 7),
    ]
    edges = (
        cycle_edges
        + extra_edges
        + [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    )
    reachable = {src: compute_bfs_levels(src, edges).keys() for src, _ in edges}
    sccs = {
        frozenset(b for b in reachable[a] if a in reachable.get(b, ()))
        for a in reachable
    }

    rows = [("g", str(a), str(b)) for a, b in edges]
    edges_df = spark.createDataFrame(rows, ["graph", "src", "dst"])
    actual = defaultdict(list)
    with settings(spark, {MAX_EDGES_PER_TASK_SETTING: str(edges_per_task)}):
        for node, component in collect_rows(find_cyclic_components(edges_df)):
            actual[component].append(int(node))
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(c) for c in sccs if len(c) > 1
    )


def test_python_solver_receives_only_deadlock_edges_with_short_ids(
    spark, tmp_path, monkeypatch
):
    def make_lock(pid, relation_id, is_granted):
        sample = {"host": "h" * 200, "ts": utc(2026, 1, 31), "locktype": "relation"}
        return sample | {
            "pid": pid,
            "relation_id": relation_id,
            "is_granted": is_granted,
        }

    def capture_and_solve(edges_df):
        captured_edges.extend(collect_rows(edges_df))
        return original_solver(edges_df)

    deadlock_rows = [
        make_lock(1, 10, True),
        make_lock(1, 20, False),
        make_lock(2, 20, True),
        make_lock(2, 10, False),
    ]
    blocked_rows = [make_lock(pid, 10, False) for pid in range(3, 500)]
    data_dir = write_tables(tmp_path, lock_samples=deadlock_rows + blocked_rows)
    locks_df = load_table(spark, data_dir, "lock_samples")
    captured_edges = []
    original_solver = cycles._solve_in_tasks
    monkeypatch.setattr(cycles, "_solve_in_tasks", capture_and_solve)

    assert_same_rows(
        find_deadlocks(locks_df).select("pid", "session_count"), [(1, 2), (2, 2)]
    )
    assert len(captured_edges) == len(deadlock_rows)
    assert max(len(identifier) for edge in captured_edges for identifier in edge) <= 24
