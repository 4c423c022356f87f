"""The clustering job end to end (with a resume), derived graphs, and sketch accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corrgraph.operators.graph import degrees, vertices
from corrgraph.operators.sketches import approx_degree_quantiles, approx_vertex_count, heavy_hubs
from corrgraph.plans.clustering_job import STANDARD, cluster_edges
from corrgraph.plans.shared_graphs import similar_parts_graph
from corrgraph.sources.text import read_clustering


def test_standard_job_on_similar_parts_and_resume(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    edges = similar_parts_graph(spark, root)
    out = os.path.join(scratch, "job")
    rep = cluster_edges(spark, edges, out, STANDARD)
    assert rep.seed == 4
    assert [t["disagreements"] for t in rep.trace] == [1612, 1363, 1335, 1321]
    assert rep.assignment.select("cluster").distinct().count() == 475
    written = read_clustering(spark, rep.output)
    assert written.count() == 1974
    again = cluster_edges(spark, edges, out, STANDARD)
    assert again.trace == rep.trace
    same = written.join(again.assignment, ["vertex", "cluster"]).count()
    assert same == 1974


def test_sketches_within_bounds(spark, data_root):
    e = spark.read.parquet(os.path.join(data_root, "sf0.01", "social_edges.parquet"))
    exact = vertices(e).count()
    est = approx_vertex_count(e).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact
    d = sorted(r["degree"] for r in degrees(e).collect())
    n = len(d)
    for r in approx_degree_quantiles(e).collect():
        ranks = [i + 1 for i, x in enumerate(d) if x == r["degree"]]
        assert ranks and min(abs(i - r["q"] * n) for i in ranks) <= 0.001 * n + 1
    ends = 2 * e.count()
    truth = {r["vertex"]: r["degree"] for r in degrees(e).where(F.col("degree") >= 0.0009 * ends).collect()}
    hubs = {r["vertex"]: r["degree_estimate"] for r in heavy_hubs(e).collect()}
    for v, deg in truth.items():
        if deg >= 0.001 * ends:
            assert v in hubs
    for v, est in hubs.items():
        assert v in truth
        assert abs(est - truth[v]) <= 0.0001 * ends


def test_heavy_hubs_at_another_fraction(spark):
    rows = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 3000)]
    e = spark.createDataFrame(rows, "src long, dst long").repartition(3)
    hubs = {r["vertex"]: r["degree_estimate"] for r in heavy_hubs(e, fraction=0.05).collect()}
    assert set(hubs) == {0}
    assert abs(hubs[0] - 399) <= 0.005 * 2 * len(rows)
