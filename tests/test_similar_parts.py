"""The graph of similar parts, and its clustering by classes of equal parts."""

import random

import pytest

from corrgraph.operators.pivot import pivot_clustering
from corrgraph.operators.scoring import cluster_count, disagreements
from corrgraph.operators.seeding import min_neighbor_clustering
from corrgraph.plans import derived, jobs, shared_graphs
from corrgraph.plans.clustering_job import cluster_edges


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """A folder with a table of parts made up for the tests: some repeated, some keys on several parts, some values missing."""
    rnd = random.Random(3)
    rows = [(rnd.randrange(150), rnd.choice("AB"), rnd.choice("xy"), rnd.randrange(1, 60)) for _ in range(160)]
    rows += rows[:10] + [(None, "A", "x", 5), (500, None, "x", 5), (501, "A", "x", None), (502, "C", "x", 5)]
    root = str(tmp_path_factory.mktemp("parts"))
    spark.createDataFrame(rows, "p_partkey long, p_brand string, p_type string, p_size int").write.parquet(f"{root}/part.parquet")
    return root, rows


def test_all_pairs_come_from_a_distributed_join(spark, parts):
    root, rows = parts
    found = shared_graphs.similar_parts_graph(spark, root)
    whole = [r for r in rows if None not in r]
    expected = [(a[0], b[0]) for a in whole for b in whole if a[0] < b[0] and a[1:3] == b[1:3] and abs(a[3] - b[3]) <= 10]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("method", ["pivot", "one_hop"])
def test_classes_give_the_cost_of_the_whole_graph(spark, parts, method):
    root, _ = parts
    edges = shared_graphs.similar_parts_graph(spark, root)
    if method == "pivot":
        found, whole = shared_graphs.pivot_similar_parts(spark, root), pivot_clustering(edges).assignment
    else:
        found, whole = shared_graphs.cluster_similar_parts(spark, root), min_neighbor_clustering(edges)
    cost = disagreements(edges, whole).first().disagreements
    assert tuple(found.first()) == (cluster_count(whole).first().n_clusters, cost)


def test_copies_of_parts_add_no_edges_between_classes(spark):
    rows = [(i, "A", "x", i % 4) for i in range(400)]
    graph = derived.similar_parts_twins(spark.createDataFrame(rows, "p_partkey long, p_brand string, p_type string, p_size int"))
    edges = graph.edges.collect()
    assert len(edges) == 10 and sum(e.rows for e in edges) == 400 * 399 // 2


def test_job_on_classes_gives_the_clustering_of_the_whole_graph(spark, parts, scratch):
    root, _ = parts
    whole = cluster_edges(spark, shared_graphs.similar_parts_graph(spark, root), f"{scratch}/whole")
    found = jobs.cluster_similar_parts_full(spark, root, f"{scratch}/classes")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.assignment.collect()))
    again = cluster_edges(spark, shared_graphs.similar_parts_twins(spark, root), f"{scratch}/classes")
    assert (again.seed, again.trace, again.start_costs) == (whole.seed, whole.trace, whole.start_costs)
