"""Plan shape: the core operators stay in the JVM and never pair rows without a key."""

from __future__ import annotations

import re

import pytest

from conftest import edges_of
from corrgraph.operators import graph, seeding
from corrgraph.operators.graph import canonical_edges, degrees, label_edges
from corrgraph.operators.refine import cluster_links, propose_moves
from corrgraph.operators.scoring import cluster_report, disagreements, same_cluster_degree
from corrgraph.operators.seeding import min_neighbor_starts, score_starts
from corrgraph.operators.verify import clustering_checks, unmatched_free_edges, vertex_mismatches

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    e = canonical_edges(edges_of(spark, "1-2 1-3 2-3 3-4 4-5 4-6 5-6 6-6"))
    a = spark.createDataFrame(
        [(k, v, c) for k in (1, 2) for v, c in zip(range(1, 7), [1, 1, 1, 4, 4, 4])],
        "sid long, vertex long, cluster long",
    )
    groups = spark.createDataFrame([(1,), (2,)], "sid long")
    return e, a, groups


def test_no_python_and_no_keyless_joins(spark, inputs):
    e, a, groups = inputs
    starts = min_neighbor_starts(e, list(range(10)))
    pairs = spark.createDataFrame([(1, 1, 2)], "sid long, src long, dst long")
    frames = {
        "degrees": degrees(e),
        "label_edges": label_edges(e, a, ["sid"]),
        "disagreements": disagreements(e, a, ["sid"], groups),
        "same_cluster_degree": same_cluster_degree(e, a, ["sid"]),
        "cluster_report": cluster_report(e, a, ["sid"]),
        "cluster_links": cluster_links(e, a, ["sid"]),
        "propose_moves": propose_moves(e, a, "standard", ["sid"]),
        "propose_moves_hub": propose_moves(e, a, "hub", ["sid"], max_degree=2),
        "min_neighbor_starts": starts,
        "score_starts": score_starts(e, starts, list(range(10))),
        "vertex_mismatches": vertex_mismatches(e, a, ["sid"], groups),
        "unmatched_free_edges": unmatched_free_edges(e, pairs, ["sid"], groups),
        "clustering_checks_keys": clustering_checks(e, a, ["sid"], groups).select("sid"),
    }
    for name, df in frames.items():
        text = plan_text(df)
        for word in FORBIDDEN:
            if word in ("CartesianProduct", "BroadcastNestedLoopJoin") and name == "clustering_checks_keys":
                # the vertex-set check compares with one single-row total, joined without a key
                continue
            assert word not in text, f"{name} plans a {word}"


def test_partial_aggregation_before_shuffle(spark, inputs):
    e, _, _ = inputs
    text = plan_text(min_neighbor_starts(e, [0, 1]))
    assert "partial_min" in text


def test_vertices_left_in_place_dont_make_edge_ends_move(spark):
    edges = edges_of(spark, "1-2 1-3 2-3 3-4 4-5 4-6 5-6")
    start = spark.createDataFrame(list(enumerate([1, 1, 1, 3, 4, 4], start=1)), "vertex long, cluster long")
    assert 4 in {r.vertex for r in propose_moves(edges, start, "hub").collect()}
    moves = propose_moves(edges, start, "hub", frozen=spark.createDataFrame([(4,), (4,)], "vertex long"))
    assert "LeftAnti" not in plan_text(moves)
    assert 4 not in {r.vertex for r in moves.collect()}


def test_the_edge_report_takes_more_parts_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(graph, "ROWS_EACH", 10)
    edges = spark.range(100).selectExpr("id % 10 as src", "id % 7 as dst")
    found = graph.edge_quality(edges)
    assert ", 11)" in plan_text(found)
    rows = [(i % 10, i % 7) for i in range(100)]
    pairs, both = {tuple(sorted(r)) for r in rows}, {r for r in rows if r[0] < r[1] and r[::-1] in rows}
    loops = sum(x == y for x, y in rows)
    assert found.first() == (100, len(pairs), 100 - len(pairs), len(both), loops)


def test_seed_scores_label_the_vertices_once(spark):
    edges = spark.range(100).selectExpr("id % 10 as src", "id % 7 as dst")
    assert "md5" not in plan_text(seeding.score_seeds(edges))


def test_starts_move_no_priorities_with_the_edge_ends(spark):
    edges = spark.range(300).selectExpr("id % 70 as src", "(id * id) % 41 as dst")
    found = min_neighbor_starts(edges, range(12))
    assert "REPARTITION_BY_COL" in plan_text(found)
    priorities = {s: {r.vertex: (r.priority, r.vertex) for r in seeding.vertex_priorities(edges, s).collect()} for s in range(12)}
    near = {v: {v} for v in priorities[0]}
    for r in edges.collect():
        near[r.src].add(r.dst)
        near[r.dst].add(r.src)
    expected = {v: tuple(min(priorities[s][u] for u in around)[1] for s in range(12)) for v, around in near.items()}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_links_meet_at_their_vertex_in_one_move(spark):
    edges = edges_of(spark, "1-2 1-3 2-3 3-4 4-5 4-6 5-6")
    start = spark.createDataFrame(list(enumerate([1, 1, 1, 3, 4, 4], start=1)), "vertex long, cluster long")
    text = plan_text(propose_moves(edges, start, "hub", parts=7))
    moved = re.findall(r"hashpartitioning\(([^)]*)\), REPARTITION_BY_NUM", re.sub(r"#\d+L?", "", text))
    assert moved == ["vertex, 7"]
    assert "hashpartitioning(vertex, own" not in re.sub(r"#\d+L?", "", text)
