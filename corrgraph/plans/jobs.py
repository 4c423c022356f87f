"""The clustering jobs as table-level entry points.

Each runs the clustering job (see :mod:`corrgraph.plans.clustering_job`) on
one graph and returns its final clustering ``(vertex, cluster)``. Without an
``out_dir`` the job writes to a fresh folder under the session's checkpoint
folder, which is shared storage on a cluster.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.operators.graph import canonical_edges
from corrgraph.operators.scoring import cluster_count, entity_accuracy
from corrgraph.operators.twins import TwinGraph
from corrgraph.operators.verify import verify_clustering
from corrgraph.plans.clustering_job import (
    HUB, PIVOT, STANDARD, VARIANTS, ClusterConfig, accepted_text_edges, cluster_edges, config_for,
)
from corrgraph.plans.merging_job import cluster_and_merge
from corrgraph.plans.shared_graphs import raw_lineitem_graph, similar_parts_twins
from corrgraph.plans.strategy import HUB_LIMIT, SPARSE_EDGES
from corrgraph.session import checkpoint_dir
from corrgraph.sources.tables import read_edge_lines, read_edges, read_entities
from corrgraph.sources.text import read_clustering


def job_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/corrgraph-jobs/{name}-{uuid.uuid4().hex}"


def _run(spark: SparkSession, edges: DataFrame | TwinGraph, name: str, cfg: ClusterConfig, out_dir: str | None) -> DataFrame:
    return cluster_edges(spark, edges, out_dir or job_folder(spark, name), cfg).assignment


def cluster_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Standard job on the follower graph."""
    return _run(spark, read_edges(spark, root, "social_edges"), "cluster_graph", STANDARD, out_dir)


def cluster_graph_merged(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Standard job on the follower graph, then loose clusters split and clusters merged while the cost falls."""
    return cluster_and_merge(spark, read_edges(spark, root, "social_edges"), out_dir or job_folder(spark, "cluster_graph_merged"))[0]


def cluster_graph_hub(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hub job on the follower graph: hub move rule, vertices above degree 50,000 frozen."""
    return _run(spark, read_edges(spark, root, "social_edges"), "cluster_graph_hub", HUB, out_dir)


def cluster_graph_pivot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Documented method on the follower graph: true-pivot starts, exact move rule."""
    return _run(spark, read_edges(spark, root, "social_edges"), "cluster_graph_pivot", PIVOT, out_dir)


def cluster_match_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Entity resolution: the standard job on the candidate duplicate-record graph."""
    return _run(spark, read_edges(spark, root, "match_edges"), "cluster_match_graph", STANDARD, out_dir)


def cluster_similar_parts_full(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The standard job on the similar-parts graph."""
    return _run(spark, similar_parts_twins(spark, root), "cluster_similar_parts_full", STANDARD, out_dir)


def cluster_raw_graph_hub(spark: SparkSession, root: str, out_dir: str | None = None, max_degree: int = 20) -> DataFrame:
    """The hub job on the dirty line-item graph with a low degree limit."""
    cfg = replace(HUB, max_degree=max_degree)
    return _run(spark, raw_lineitem_graph(spark, root), "cluster_raw_graph_hub", cfg, out_dir)


def cluster_and_verify(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cluster the follower graph, read the written file back and verify it.

    Returns one row: the verifier's ``valid, failure, n_clusters`` and its
    per-vertex cost, next to the cost the job reported by the pair formula.
    """
    edges = read_edges(spark, root, "social_edges")
    out = out_dir or job_folder(spark, "cluster_and_verify")
    report = cluster_edges(spark, edges, out, STANDARD)
    written = read_clustering(spark, report.output).select(F.lit(0).cast("long").alias("run"), "vertex", "cluster")
    groups = spark.createDataFrame([(0,)], "run long")
    verdict = verify_clustering(canonical_edges(edges), written, ["run"], groups)
    return verdict.select(
        "valid",
        "failure",
        F.col("n_clusters").cast("long"),
        F.col("disagreements").cast("long"),
        F.lit(report.disagreements).cast("long").alias("job_disagreements"),
    )


def cluster_graph_strategy(
    spark: SparkSession, root: str, out_dir: str | None = None, hub_limit: int = HUB_LIMIT, sparse_edges: int = SPARSE_EDGES
) -> DataFrame:
    """Each edge table clustered by the strategy that suits it: ``(graph, strategy, vertex, cluster)``.

    Each graph has its own folder below ``out_dir``.
    """
    out = out_dir or job_folder(spark, "cluster_graph_strategy")
    parts = []
    for name in ("social_edges", "match_edges"):
        edges = read_edges(spark, root, name)
        strategy, cfg = config_for(edges, hub_limit, sparse_edges)
        found = cluster_edges(spark, edges, f"{out}/{name}", cfg).assignment
        parts.append(found.select(F.lit(name).alias("graph"), F.lit(strategy).alias("strategy"), "vertex", "cluster"))
    return parts[0].unionByName(parts[1])


def cluster_edge_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The standard job on the graph of all accepted uploads; files with a malformed line add nothing."""
    edges, _ = accepted_text_edges(read_edge_lines(spark, root))
    return _run(spark, edges, "cluster_edge_files", STANDARD, out_dir)


def entity_resolution_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cost and accuracy of each clustering method on the candidate duplicate-record graph, one row per method."""
    out = out_dir or job_folder(spark, "entity_resolution_report")
    edges = read_edges(spark, root, "match_edges")
    reports = {method: cluster_edges(spark, edges, f"{out}/{method}", cfg) for method, cfg in VARIANTS.items()}
    parts = [r.assignment.withColumn("method", F.lit(method)) for method, r in reports.items()]
    found = parts[0].unionByName(parts[1]).unionByName(parts[2])
    methods = spark.createDataFrame([(m, r.disagreements) for m, r in reports.items()], "method string, disagreements long")
    accuracy = entity_accuracy(found, read_entities(spark, root), ["method"], methods.select("method"))
    sizes = cluster_count(found, ["method"], groups=methods.select("method"))
    columns = ["same_cluster_pairs", "same_entity_pairs", "shared_pairs", "precision", "recall"]
    return methods.join(sizes, "method").join(accuracy, "method").select("method", "n_clusters", "disagreements", *columns)
