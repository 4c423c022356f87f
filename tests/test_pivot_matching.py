"""Pivot clustering and greedy matching against their sequential definitions."""

from __future__ import annotations

import hashlib
import random

import pytest

from conftest import edges_of
from corrgraph.operators import pivot
from corrgraph.operators.matching import greedy_matching
from corrgraph.operators.pivot import RoundLimitExceeded, pivot_clustering
from corrgraph.operators.seeding import min_neighbor_clustering
from corrgraph.operators.verify import verify_matching
from corrgraph.session import kept_by, placed_by


def prio(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def sequential_pivot(rows, seed=0):
    adj = {}
    for a, b in rows:
        adj.setdefault(a, set())
        adj.setdefault(b, set())
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    order = sorted(adj, key=lambda v: (prio(f"{seed}:{v}"), v))
    label = {}
    for v in order:
        if v in label:
            continue
        label[v] = v
        for u in adj[v]:
            label.setdefault(u, v)
    return label


def sequential_matching(rows, seed=0):
    pairs = sorted({(min(a, b), max(a, b)) for a, b in rows if a != b}, key=lambda p: (prio(f"{seed}:{p[0]}:{p[1]}"), p))
    used, out = set(), set()
    for u, v in pairs:
        if u not in used and v not in used:
            used |= {u, v}
            out.add((u, v))
    return out


def graph(rng, n, m):
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    return rows + rows[:5] + [(b, a) for a, b in rows[:5]]


@pytest.mark.parametrize("seed", [0, 3])
def test_pivot_equals_sequential(spark, seed):
    rows = graph(random.Random(seed), 60, 150)
    e = spark.createDataFrame(rows, "src long, dst long")
    got = {r["vertex"]: r["cluster"] for r in pivot_clustering(e, seed=seed).assignment.collect()}
    assert got == sequential_pivot(rows, seed)


def test_pivot_round_limit(spark):
    rows = [(i, i + 1) for i in range(40)]
    e = spark.createDataFrame(rows, "src long, dst long")
    ids = spark.createDataFrame([(v, v) for v in range(41)], "vertex long, priority long")
    with pytest.raises(RoundLimitExceeded):
        pivot_clustering(e, priorities=ids, max_rounds=3)


@pytest.mark.parametrize("seed", [0, 5])
def test_matching_equals_sequential_and_is_valid(spark, seed):
    rows = graph(random.Random(seed + 100), 50, 140)
    e = spark.createDataFrame(rows, "src long, dst long")
    m = greedy_matching(e, seed=seed)
    assert {tuple(r) for r in m.collect()} == sequential_matching(rows, seed)
    keyed = m.selectExpr("1L as sid", "src", "dst")
    one = spark.createDataFrame([(1,)], "sid long")
    assert verify_matching(e, keyed, ["sid"], one).collect()[0]["valid"]


def test_one_hop_ignores_orientation_and_repeats(spark):
    rows = graph(random.Random(9), 40, 90)
    a = spark.createDataFrame(rows, "src long, dst long")
    b = spark.createDataFrame([(y, x) for x, y in rows] + rows[:10], "src long, dst long")
    ga = sorted(tuple(r) for r in min_neighbor_clustering(a).collect())
    gb = sorted(tuple(r) for r in min_neighbor_clustering(b).collect())
    assert ga == gb


def test_pivot_starts_for_several_seeds(spark):
    from corrgraph.operators.pivot import pivot_starts

    rows = graph(random.Random(21), 50, 120)
    e = spark.createDataFrame(rows, "src long, dst long")
    got = pivot_starts(e, [0, 4, 7]).assignment.collect()
    for seed in (0, 4, 7):
        mine = {r["vertex"]: r["cluster"] for r in got if r["seed"] == seed}
        assert mine == sequential_pivot(rows, seed)


def test_rows_placed_by_a_column_stay_where_they_are_in_joins_on_it(spark):
    rows = placed_by(spark.range(1000).selectExpr("id % 10 as k", "id"), "k")
    other = spark.range(10).withColumnRenamed("id", "k")
    joined = rows.join(other.hint("shuffle_hash"), "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert joined.count() == 1000
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_one_seed_compares_ends_without_moving_edges_to_priorities(spark, monkeypatch):
    plans = []

    def watched(df, column, parts):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept_by(df, column, parts)

    monkeypatch.setattr(pivot, "kept_by", watched, raising=False)
    edges = edges_of(spark, "1-2 2-3 3-4 4-5 5-1 5-5")
    found = {r.vertex: r.cluster for r in pivot.pivot_clustering(edges).assignment.collect()}
    assert len(plans) == 1 and "Join" not in plans[0]
    orders = pivot.seeded_orders(edges, [0])
    assert found == {r.vertex: r.cluster for r in pivot.pivot_starts(edges, [0], orders).assignment.collect()}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
