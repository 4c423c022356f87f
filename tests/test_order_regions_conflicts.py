"""Ordered moves, regions, conflicts and larger matchings against plain searches on small random graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from corrgraph.operators.conflicts import disjoint_conflicts
from corrgraph.operators.matching import large_matching
from corrgraph.operators.refine import refine
from corrgraph.operators.regions import refine_regions, regions


def graph(rng, n, m, parts=1):
    """Random edges within each of several parts, with repeats and self-loops."""
    rows = [(rng.randrange(n) + n * k, rng.randrange(n) + n * k) for k in range(parts) for _ in range(m)]
    return rows + rows[:5] + [(b, a) for a, b in rows[:5]]


def cost(rows, label):
    sizes = Counter(label.values())
    return len(rows) - 2 * sum(label[a] == label[b] for a, b in rows) + sum(s * (s - 1) // 2 for s in sizes.values())


def one_by_one(rows, label, sweeps=3):
    """Visits the vertices in order, and returns the labels and the cost after each sweep."""
    near, label = defaultdict(list), dict(label)
    for a, b in rows:
        if a != b:
            near[a].append(b)
            near[b].append(a)
    log = [cost(rows, label)]
    for _ in range(sweeps):
        moved = False
        for v in sorted(label):
            sizes, links = Counter(label.values()), Counter(label[u] for u in near[v])
            own = label[v]
            best = min(((2 * links[own] - 2 * n + sizes[t] - sizes[own] + 1, t) for t, n in links.items() if t != own), default=(0, 0))
            if best[0] < 0:
                label[v], moved = best[1], True
        if not moved:
            break
        log.append(cost(rows, label))
    return label, log


def test_each_region_is_refined_as_if_alone(spark):
    rng = random.Random(4)
    rows = graph(rng, 12, 25, parts=4)
    vertices = sorted({v for pair in rows for v in pair})
    label = {v: v // 12 * 100 + rng.randrange(4) for v in vertices}
    label |= {v: 7 for v in vertices if v in (vertices[0], vertices[-1])}  # one cluster ties two parts together
    edges = spark.createDataFrame(rows, "src long, dst long")
    start = spark.createDataFrame([(1, v, c) for v, c in label.items()], "sid long, vertex long, cluster long")
    got = {r.vertex: r.cluster for r in refine_regions(edges, start, ["sid"]).collect()}
    found = defaultdict(set)
    for r in regions(edges, start, ["sid"]).collect():
        found[r.region].add(r.vertex)
    low = {v: v for v in vertices}
    links = rows + [(a, b) for a, b in combinations(vertices, 2) if label[a] == label[b]]
    for _ in vertices:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    assert {v: r for r, members in found.items() for v in members} == low and len(found) > 1
    for members in found.values():
        mine = spark.createDataFrame([(v, label[v]) for v in members], "vertex long, cluster long")
        alone = refine(spark.createDataFrame([p for p in rows if p[0] in members], "src long, dst long"), mine).assignment
        assert {r.vertex: r.cluster for r in alone.collect()} == {v: got[v] for v in members}


def pairs_of(c, a, b):
    return {(min(c, a), max(c, a)), (min(c, b), max(c, b)), (a, b)}


@pytest.mark.parametrize("rows", [graph(random.Random(5), 25, 70), [(0, i) for i in range(1, 30)] + [(1, 2)], [(1, 2), (2, 3), (1, 3), (3, 3)]])
def test_conflicts_share_no_pair_and_none_can_be_added(spark, rows):
    found = [tuple(r) for r in disjoint_conflicts(spark.createDataFrame(rows, "src long, dst long")).collect()]
    present = {(min(p), max(p)) for p in rows if p[0] != p[1]}
    near = defaultdict(set)
    for a, b in present:
        near[a].add(b)
        near[b].add(a)
    every = {(c, a, b) for c in near for a, b in combinations(sorted(near[c]), 2) if (a, b) not in present}
    used = [p for f in found for p in pairs_of(*f)]
    assert set(found) <= every and len(set(used)) == len(used) == 3 * len(found)
    assert all(pairs_of(*f) & set(used) for f in every)
    again = disjoint_conflicts(spark.createDataFrame([(b, a) for a, b in rows[::-1]] + rows[:3], "src long, dst long"))
    assert {tuple(r) for r in again.collect()} == set(found)


def test_the_bound_is_at_most_the_best_cost(spark):
    rows = list({(min(p), max(p)) for p in graph(random.Random(6), 7, 12) if p[0] != p[1]})
    vertices = sorted({v for pair in rows for v in pair})

    def labellings(i, used):
        if i == len(vertices):
            yield {}
            return
        for c in range(used + 1):
            for rest in labellings(i + 1, max(used, c + 1)):
                yield {vertices[i]: c, **rest}

    best = min(cost(rows, label) for label in labellings(0, 0))
    assert 0 < disjoint_conflicts(spark.createDataFrame(rows, "src long, dst long")).count() <= best


@pytest.mark.parametrize("rows", [graph(random.Random(8), 60, 75), [(i, i + 1) for i in range(9)], [(1, 2), (1, 3), (2, 3)]])
def test_no_exchange_can_enlarge_the_matching(spark, rows):
    found = {tuple(r) for r in large_matching(spark.createDataFrame(rows, "src long, dst long")).collect()}
    present = {(min(p), max(p)) for p in rows if p[0] != p[1]}
    ends = [v for p in found for v in p]
    assert found <= present and len(set(ends)) == len(ends)
    free = defaultdict(set)
    for a, b in present:
        assert a in ends or b in ends
        if b not in ends:
            free[a].add(b)
        if a not in ends:
            free[b].add(a)
    assert not any(x != y for b, c in found for x in free[b] for y in free[c])
