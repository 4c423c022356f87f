"""Weighted clustering and sampled estimates on small made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from corrgraph.operators.sampling import estimate_seeds
from corrgraph.operators.seeding import score_seeds
from corrgraph.operators.weighted import cluster_by_weights, signed_cost, votes


def cost(weights, label):
    return sum(max(-w if label[a] == label[b] else w, 0) for a, b, w in weights)


@pytest.mark.parametrize("seed", [1, 2])
def test_no_single_move_improves_a_weighted_clustering(spark, seed):
    rng = random.Random(seed)
    weights = [(a, b, rng.choice([-2.5, -1.0, 0.0, 0.5, 1.0, 3.0])) for a, b in combinations(range(24), 2) if rng.random() < 0.3]
    start = {v: rng.randrange(5) for v in range(26)}
    table = spark.createDataFrame(weights, "src long, dst long, weight double")
    first = spark.createDataFrame(list(start.items()), "vertex long, cluster long")
    found = cluster_by_weights(table, first)
    label = {r.vertex: r.cluster for r in found.collect()}
    assert label.keys() == start.keys() and cost(weights, label) <= cost(weights, start)
    assert signed_cost(table, found).first()["cost"] == pytest.approx(cost(weights, label))
    for v in label:
        assert all(cost(weights, {**label, v: c}) >= cost(weights, label) - 1e-6 for c in {*label.values(), "new"})
    low = {v: v for v in label}
    for _ in label:
        for a, b, w in weights:
            if w > 0 and label[a] == label[b]:
                low[a] = low[b] = min(low[a], low[b])
    assert low == label


def test_votes_count_where_both_ends_are_listed_once(spark):
    rows = [(1, 1, 5), (1, 2, 5), (1, 3, 6), (2, 1, 7), (2, 2, 8), (2, 3, 8), (2, 3, 8)]
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4)], "src long, dst long")
    got = votes(pairs, spark.createDataFrame(rows, "sid long, vertex long, cluster long"), "sid")
    assert {(r.src, r.dst): r.weight for r in got.collect()} == {(1, 2): 0, (1, 3): -1, (2, 3): -1, (3, 4): 0}


def test_estimates_are_exact_on_all_vertices_and_unbiased_on_samples(spark):
    rng = random.Random(3)
    rows = [(0, i) for i in range(1, 150)] + [(rng.randrange(400), rng.randrange(400)) for _ in range(700)] + [(5, 5)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    exact = {r.seed: r.disagreements for r in score_seeds(edges, [0, 1, 2]).collect()}
    full = estimate_seeds(edges, [0, 1, 2]).collect()
    assert {r.seed: r.estimate for r in full} == exact
    assert [r.seed for r in full if r.chosen] == [min(exact, key=lambda s: (exact[s], s))]
    sums = defaultdict(float)
    for draw in range(12):
        for r in estimate_seeds(edges, [0, 1, 2], share=0.5, at_least=100, draw=draw).collect():
            sums[r.seed] += r.estimate / 12
    assert all(abs(sums[s] - exact[s]) < 0.15 * exact[s] for s in exact)
