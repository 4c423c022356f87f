"""Hand-worked graphs: one-hop start, pivot clustering and scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import edges_of, id_priorities
from corrgraph.operators.graph import canonical_edges
from corrgraph.operators.pivot import pivot_clustering
from corrgraph.operators.scoring import disagreements, vertex_disagreements
from corrgraph.operators.seeding import min_neighbor_clustering

GRAPHS = {
    "bridge": "1-2 1-3 2-3 3-4 4-5 4-6 5-6",
    "star": "1-2 2-3 2-4 2-5 2-6",
    "late": "1-2 2-3 3-5 4-5",
    "dirty": "1-2 2-1 2-3 3-3",
}
ONE_HOP = {
    "bridge": ([1, 1, 1, 3, 4, 4], 3),
    "star": ([1, 1, 2, 2, 2, 2], 10),
    "late": ([1, 1, 2, 4, 3], 3),
    "dirty": ([1, 1, 2], -1),
}
PIVOT = {
    "bridge": ([1, 1, 1, 4, 4, 4], 1),
    "star": ([1, 1, 3, 4, 5, 6], 4),
    "late": ([1, 1, 3, 4, 3], 2),
    "dirty": ([1, 1, 3], -1),
}


def labels(df):
    return [r["cluster"] for r in df.orderBy("vertex").collect()]


def cost(edges, assignment):
    return disagreements(canonical_edges(edges), assignment).collect()[0]["disagreements"]


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_one_hop_start(spark, name):
    e = edges_of(spark, GRAPHS[name])
    a = min_neighbor_clustering(e, id_priorities(e))
    want_labels, want_cost = ONE_HOP[name]
    assert labels(a) == want_labels
    assert cost(e, a) == want_cost


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_pivot(spark, name):
    e = edges_of(spark, GRAPHS[name])
    res = pivot_clustering(e, id_priorities(e))
    want_labels, want_cost = PIVOT[name]
    assert labels(res.assignment) == want_labels
    assert cost(e, res.assignment) == want_cost


def test_vertex_formula(spark):
    e = edges_of(spark, GRAPHS["bridge"])
    a = min_neighbor_clustering(e, id_priorities(e))
    per = {r["vertex"]: r["disagreements"] for r in vertex_disagreements(canonical_edges(e), a).collect()}
    assert [per[v] for v in range(1, 7)] == [0, 0, 1, 3, 1, 1]
    e = edges_of(spark, GRAPHS["dirty"])
    a = min_neighbor_clustering(e, id_priorities(e))
    per = {r["vertex"]: r["disagreements"] for r in vertex_disagreements(canonical_edges(e), a).collect()}
    assert [per[v] for v in range(1, 4)] == [-1, 0, -1]


def test_empty(spark):
    e = spark.createDataFrame([], "src long, dst long")
    a = min_neighbor_clustering(e, id_priorities(e))
    assert a.count() == 0
    row = disagreements(e, a).collect()[0]
    assert (row["cut_edges"], row["missing_pairs"], row["disagreements"]) == (0, 0, 0)
    assert pivot_clustering(e).assignment.count() == 0
    assert F is not None
