"""Hand-worked refinement sweeps, verifier failures, and properties on random graphs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import edges_of
from corrgraph.operators.graph import canonical_edges
from corrgraph.operators.refine import apply_moves, propose_moves, refine
from corrgraph.operators.scoring import disagreements, vertex_disagreements
from corrgraph.operators.verify import verify_clustering, verify_matching

BRIDGE = "1-2 1-3 2-3 3-4 4-5 4-6 5-6"


def assignment(spark, labels, key=None):
    rows = [(v, c) for v, c in enumerate(labels, start=1)]
    return spark.createDataFrame(rows, "vertex long, cluster long")


def one_sweep(spark, edges, labels, rule, max_degree=None):
    a = assignment(spark, labels)
    moves = propose_moves(edges, a, rule=rule, max_degree=max_degree)
    cand = apply_moves(a, moves)
    got = [r["cluster"] for r in cand.orderBy("vertex").collect()]
    return got, disagreements(edges, cand).collect()[0]["disagreements"]


@pytest.mark.parametrize(
    "rule,max_degree,want,cost",
    [
        ("standard", None, [1, 1, 1, 4, 3, 3], 3),
        ("exact", None, [1, 1, 1, 4, 4, 4], 1),
        ("hub", None, [1, 1, 1, 1, 4, 4], 4),
        ("standard", 2, [1, 1, 1, 3, 3, 3], 1),
    ],
)
def test_one_sweep_on_bridge(spark, rule, max_degree, want, cost):
    e = edges_of(spark, BRIDGE)
    assert one_sweep(spark, e, [1, 1, 1, 3, 4, 4], rule, max_degree) == (want, cost)


def test_neighbours_swap(spark):
    e = edges_of(spark, "1-2")
    assert one_sweep(spark, e, [1, 2], "standard") == ([2, 1], 1)


def test_refine_keeps_improving_prefix(spark):
    e = edges_of(spark, BRIDGE)
    res = refine(e, assignment(spark, [1, 1, 1, 3, 4, 4]), rule="exact")
    assert [t[1:] for t in res.trace] == [(3, True), (1, True), (1, False)]
    assert [r["cluster"] for r in res.assignment.orderBy("vertex").collect()] == [1, 1, 1, 4, 4, 4]
    res = refine(e, assignment(spark, [1, 1, 1, 3, 4, 4]), rule="standard")
    assert [t[1:] for t in res.trace] == [(3, True), (3, False)]


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "sid long, vertex long, cluster long")


def test_verify_clustering_failures(spark):
    e = canonical_edges(edges_of(spark, BRIDGE))
    good = [(1, v, c) for v, c in zip(range(1, 7), [1, 1, 1, 4, 4, 4])]
    rows = (
        good
        + [(2, v, c) for _, v, c in good] + [(2, 1, 1)]
        + [(3, v, c) for _, v, c in good if v != 6]
        + [(4, v, c) for _, v, c in good] + [(4, 7, 4)]
        + [(5, v, c) for _, v, c in good if v != 6] + [(5, 1, 1)]
    )
    groups = spark.createDataFrame([(i,) for i in range(1, 7)], "sid long")
    got = {r["sid"]: tuple(r)[1:] for r in verify_clustering(e, _keyed(spark, rows), ["sid"], groups).collect()}
    assert got == {
        1: (True, None, 2, 1),
        2: (False, "duplicate_vertex", None, None),
        3: (False, "vertex_set_mismatch", None, None),
        4: (False, "vertex_set_mismatch", None, None),
        5: (False, "duplicate_vertex", None, None),
        6: (False, "vertex_set_mismatch", None, None),
    }


def test_verify_matching_failures(spark):
    e = edges_of(spark, BRIDGE)
    rows = [
        (1, 2, 1), (1, 3, 4), (1, 5, 6),
        (2, 1, 2),
        (4, 1, 2), (4, 2, 1),
        (5, 1, 6),
        (6, 1, 2), (6, 2, 3),
    ]
    m = spark.createDataFrame(rows, "sid long, src long, dst long")
    groups = spark.createDataFrame([(i,) for i in range(1, 7)], "sid long")
    got = {r["sid"]: tuple(r)[1:] for r in verify_matching(e, m, ["sid"], groups).collect()}
    assert got == {
        1: (True, None, 3),
        2: (True, None, 1),
        3: (True, None, 0),
        4: (False, "duplicate_edge", None),
        5: (False, "not_in_graph", None),
        6: (False, "shared_vertex", None),
    }
    dirty = edges_of(spark, "1-2 2-1 2-3 3-3")
    loop = spark.createDataFrame([(1, 3, 3)], "sid long, src long, dst long")
    one = spark.createDataFrame([(1,)], "sid long")
    assert verify_matching(dirty, loop, ["sid"], one).collect()[0]["failure"] == "shared_vertex"


def _random_graph(rng, n, m, dirty):
    rows = []
    for _ in range(m):
        a, b = rng.randrange(n), rng.randrange(n)
        if not dirty and a == b:
            continue
        rows.append((a, b))
    if dirty:
        rows += rows[: m // 5] + [(b, a) for a, b in rows[: m // 7]]
    return rows


def _brute_cost(rows, labels):
    edges = [(min(a, b), max(a, b)) for a, b in rows]
    verts = sorted({v for e in edges for v in e})
    cut = sum(1 for a, b in edges if labels[a] != labels[b])
    pairs = 0
    es = {}
    for a, b in edges:
        es[(a, b)] = es.get((a, b), 0) + 1
    for i, u in enumerate(verts):
        for v in verts[i:]:
            if labels[u] == labels[v]:
                pairs += (1 if u != v else 0) - es.get((u, v), 0)
    return cut + pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cost_formulas_agree_with_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = _random_graph(rng, 25, 60, dirty=seed != 1)
    verts = sorted({v for r in rows for v in r})
    labels = {v: rng.randrange(5) for v in verts}
    e = spark.createDataFrame(rows, "src long, dst long")
    a = spark.createDataFrame(list(labels.items()), "vertex long, cluster long")
    pair = disagreements(e, a).collect()[0]["disagreements"]
    per_vertex = vertex_disagreements(e, a).agg(F.sum("disagreements")).collect()[0][0]
    assert pair == _brute_cost(rows, labels)
    assert per_vertex == 2 * pair


def test_exact_delta_is_true_change(spark):
    rng = random.Random(7)
    rows = _random_graph(rng, 20, 45, dirty=False)
    rows = list({(min(a, b), max(a, b)) for a, b in rows})
    verts = sorted({v for r in rows for v in r})
    labels = {v: rng.randrange(4) for v in verts}
    e = spark.createDataFrame(rows, "src long, dst long")
    a = spark.createDataFrame(list(labels.items()), "vertex long, cluster long")
    before = _brute_cost(rows, labels)
    for r in propose_moves(e, a, rule="exact").collect():
        moved = dict(labels)
        moved[r["vertex"]] = r["target"]
        assert _brute_cost(rows, moved) - before == r["delta"]


def test_refine_never_raises_cost_and_keeps_hubs(spark):
    rng = random.Random(11)
    rows = _random_graph(rng, 30, 90, dirty=True) + [(0, v) for v in range(1, 30)]
    verts = sorted({v for r in rows for v in r})
    labels = {v: rng.randrange(6) for v in verts}
    e = spark.createDataFrame(rows, "src long, dst long")
    a = spark.createDataFrame(list(labels.items()), "vertex long, cluster long")
    res = refine(e, a, rule="hub", max_degree=20)
    costs = [t[1] for t in res.trace if t[2]]
    assert costs == sorted(costs, reverse=True)
    final = {r["vertex"]: r["cluster"] for r in res.assignment.collect()}
    assert final[0] == labels[0]
    assert _brute_cost(rows, final) == costs[-1]
