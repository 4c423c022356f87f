"""Jobs over the record graph ``match_edges`` and the submitted solutions.

Clusterings and matchings are keyed by ``submission_id``; only submissions of
the matching ``kind`` in ``submissions`` are considered. "Valid" clusterings
are those the clustering verifier accepts (one row per graph vertex, no
vertex twice, no vertex outside the graph); every scorer below runs on all
valid clusterings at once, in one plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.operators import refine as rf
from corrgraph.operators import scoring as sc
from corrgraph.operators import sketches
from corrgraph.operators import verify as vf
from corrgraph.operators.conflicts import disjoint_conflicts as _conflicts
from corrgraph.operators.graph import canonical_edges, label_edges as _label_edges, simple_edges, vertices
from corrgraph.operators.matching import greedy_matching as _greedy, large_matching as _large
from corrgraph.operators.ordered import refine_in_order as _in_order
from corrgraph.operators.regions import refine_regions
from corrgraph.operators.weighted import cluster_by_weights, signed_cost, votes
from corrgraph.session import checkpoint_dir, cut_lineage
from corrgraph.sources.tables import read_clusterings, read_edges, read_entities, read_matchings, read_submissions
from corrgraph.sources.text import clustering_lines, numbered_lines, write_matching

KEYS = ["submission_id"]
RECORDS = "match_edges"


def record_edges(spark: SparkSession, root: str) -> DataFrame:
    """The record graph, oriented smaller id first, repeats and self-loops kept."""
    return canonical_edges(read_edges(spark, root, RECORDS))


def submissions_of(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_submissions(spark, root).where(F.col("kind") == kind).select(*KEYS)


def clustering_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of clustering submissions: ``(submission_id, vertex, cluster)``."""
    return read_clusterings(spark, root).join(submissions_of(spark, root, "clustering"), KEYS, "left_semi")


def matching_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of matching submissions: ``(submission_id, src, dst)``."""
    return read_matchings(spark, root).join(submissions_of(spark, root, "matching"), KEYS, "left_semi")


def _valid(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(edges, valid assignment rows, valid submission ids)."""
    edges = record_edges(spark, root)
    rows = clustering_rows(spark, root)
    groups = submissions_of(spark, root, "clustering")
    ok = cut_lineage(vf.clustering_checks(edges, rows, KEYS, groups).where("valid").select(*KEYS))
    return edges, rows.join(ok, KEYS, "left_semi"), ok


def label_edges(spark: SparkSession, root: str) -> DataFrame:
    """Both ends' labels on every record edge, per valid clustering."""
    edges, good, _ = _valid(spark, root)
    return _label_edges(edges, good, KEYS)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    _, good, _ = _valid(spark, root)
    return sc.cluster_sizes(good, KEYS)


def cluster_count(spark: SparkSession, root: str) -> DataFrame:
    _, good, ok = _valid(spark, root)
    return sc.cluster_count(good, KEYS, groups=ok)


def approx_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    """HLL estimate of each valid clustering's number of labels."""
    _, good, ok = _valid(spark, root)
    est = sketches.approx_distinct(good, "cluster", KEYS)
    return ok.join(est, KEYS, "left").select(
        *KEYS, F.coalesce("estimate", F.lit(0)).cast("long").alias("n_clusters_estimate")
    )


def cut_edges(spark: SparkSession, root: str) -> DataFrame:
    edges, good, ok = _valid(spark, root)
    return sc.cut_edges(edges, good, KEYS, groups=ok)


def internal_edges(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return sc.internal_edges(edges, good, KEYS)


def missing_pairs(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return sc.missing_pairs(edges, good, KEYS)


def disagreements(spark: SparkSession, root: str) -> DataFrame:
    edges, good, ok = _valid(spark, root)
    return sc.disagreements(edges, good, KEYS, groups=ok)


def same_cluster_degree(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return sc.same_cluster_degree(edges, good, KEYS)


def vertex_disagreements(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return sc.vertex_disagreements(edges, good, KEYS)


def clustering_summary(spark: SparkSession, root: str) -> DataFrame:
    edges, good, ok = _valid(spark, root)
    return sc.clustering_summary(edges, good, KEYS, groups=ok)


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return sc.cluster_report(edges, good, KEYS)


def cluster_links(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return rf.cluster_links(edges, good, KEYS)


def propose_moves(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return rf.propose_moves(edges, good, "standard", KEYS)


def propose_moves_exact(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return rf.propose_moves(edges, good, "exact", KEYS)


def propose_moves_hub(spark: SparkSession, root: str, max_degree: int = 50_000) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return rf.propose_moves(edges, good, "hub", KEYS, max_degree=max_degree).withColumnRenamed("delta", "score")


def apply_moves(spark: SparkSession, root: str) -> DataFrame:
    edges, good, _ = _valid(spark, root)
    return rf.apply_moves(good, rf.propose_moves(edges, good, "standard", KEYS), KEYS)


def _refined(spark: SparkSession, root: str, rule: str, max_degree: int | None = None) -> rf.RefineResult:
    edges, good, ok = _valid(spark, root)
    return rf.refine(edges, good, rule=rule, keys=KEYS, max_degree=max_degree, groups=ok)


def refine(spark: SparkSession, root: str) -> DataFrame:
    return _refined(spark, root, "standard").assignment


def refine_exact(spark: SparkSession, root: str) -> DataFrame:
    return _refined(spark, root, "exact").assignment


def refine_hub(spark: SparkSession, root: str, max_degree: int = 50_000) -> DataFrame:
    return _refined(spark, root, "hub", max_degree).assignment


def refine_trace(spark: SparkSession, root: str) -> DataFrame:
    """Cost at the start and after each attempted standard sweep, per valid clustering."""
    res = _refined(spark, root, "standard")
    return spark.createDataFrame(res.trace, "submission_id long, sweep int, disagreements long, accepted boolean")


def refine_trace_hub(spark: SparkSession, root: str, max_degree: int = 50_000) -> DataFrame:
    """The hub rule's refinement log per valid clustering, as the hub job prints it."""
    res = _refined(spark, root, "hub", max_degree)
    return spark.createDataFrame(res.trace, "submission_id long, sweep int, disagreements long, accepted boolean")


def refine_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Every valid clustering after up to three sweeps that visit the vertices one after another."""
    edges, good, ok = _valid(spark, root)
    return _in_order(edges, good, KEYS, groups=ok).assignment


def refine_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Every valid clustering with each of its independent regions refined on its own."""
    edges, good, _ = _valid(spark, root)
    return refine_regions(edges, good, KEYS)


def disjoint_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Conflicts of the record graph that share no pair, each costing any clustering at least 1."""
    return _conflicts(record_edges(spark, root))


def optimality_gap(spark: SparkSession, root: str) -> DataFrame:
    """The cost of every valid clustering on the simple record graph, beside a bound that no clustering can cost less than."""
    edges, good, ok = _valid(spark, root)
    bound = F.lit(_conflicts(edges).count()).cast("long")
    costs = sc.disagreements(simple_edges(edges), good, KEYS, groups=ok)
    return costs.select(*KEYS, "disagreements", bound.alias("lower_bound"), F.try_divide("disagreements", bound).alias("ratio"))


def consensus(spark: SparkSession, root: str, weights: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One clustering ``(vertex, cluster)`` out of all submitted ones, and the costs ``(submission_id, cost)``.

    ``weights`` ``(src, dst, weight)`` with real numbers may replace the submissions' votes on each pair of records. The search
    starts from the cheapest valid submission. Its result's cost has a null ``submission_id``.
    """
    edges, good, _ = _valid(spark, root)
    weights = cut_lineage(votes(simple_edges(edges), clustering_rows(spark, root), KEYS[0]) if weights is None else weights)
    costs = cut_lineage(signed_cost(weights, good, KEYS))
    best = costs.orderBy("cost", *KEYS).first()
    start = vertices(edges).select("vertex", F.col("vertex").alias("cluster")) if best is None else good.where(F.col(KEYS[0]) == best[0]).drop(*KEYS)
    found = cut_lineage(cluster_by_weights(weights, start))
    mine = signed_cost(weights, found).select(F.lit(None).cast("long").alias(KEYS[0]), "cost")
    return found, costs.unionByName(mine)


def consensus_clustering(spark: SparkSession, root: str) -> DataFrame:
    """All submitted clusterings of the record graph combined into one, by their votes on each pair."""
    return consensus(spark, root)[0]


def duplicate_vertices(spark: SparkSession, root: str) -> DataFrame:
    return vf.duplicate_vertices(clustering_rows(spark, root), KEYS)


def vertex_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return vf.vertex_mismatches(
        record_edges(spark, root), clustering_rows(spark, root), KEYS, submissions_of(spark, root, "clustering")
    )


def verify_clustering(spark: SparkSession, root: str) -> DataFrame:
    return vf.verify_clustering(
        record_edges(spark, root), clustering_rows(spark, root), KEYS, submissions_of(spark, root, "clustering")
    )


def duplicate_matches(spark: SparkSession, root: str) -> DataFrame:
    return vf.duplicate_matches(matching_rows(spark, root), KEYS)


def foreign_matches(spark: SparkSession, root: str) -> DataFrame:
    return vf.foreign_matches(record_edges(spark, root), matching_rows(spark, root), KEYS)


def conflicting_vertices(spark: SparkSession, root: str) -> DataFrame:
    return vf.conflicting_vertices(matching_rows(spark, root), KEYS)


def verify_matching(spark: SparkSession, root: str) -> DataFrame:
    return vf.verify_matching(
        record_edges(spark, root), matching_rows(spark, root), KEYS, submissions_of(spark, root, "matching")
    )


def unmatched_free_edges(spark: SparkSession, root: str) -> DataFrame:
    verdicts = verify_matching(spark, root)
    valid = verdicts.where("valid").select(*KEYS)
    return vf.unmatched_free_edges(record_edges(spark, root), matching_rows(spark, root), KEYS, valid)


def submission_review(spark: SparkSession, root: str) -> DataFrame:
    """Every submission with its checker's verdict, row count and headline figure."""
    subs = read_submissions(spark, root)
    cl = verify_clustering(spark, root).select(
        *KEYS, "valid", "failure", F.col("disagreements").alias("figure")
    )
    mt = verify_matching(spark, root).select(*KEYS, "valid", "failure", F.col("size").alias("figure"))
    verdicts = cl.unionByName(mt)
    counts = (
        read_clusterings(spark, root).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("c_rows"))
    )
    mcounts = read_matchings(spark, root).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("m_rows"))
    out = subs.join(verdicts, KEYS, "left").join(counts, KEYS, "left").join(mcounts, KEYS, "left")
    n_rows = (
        F.when(F.col("kind") == "clustering", F.coalesce("c_rows", F.lit(0)))
        .when(F.col("kind") == "matching", F.coalesce("m_rows", F.lit(0)))
        .otherwise(F.coalesce("c_rows", F.lit(0)) + F.coalesce("m_rows", F.lit(0)))
    )
    return out.select(
        *KEYS, "kind", "submitted_by", "submitted_at", "valid", "failure",
        n_rows.cast("long").alias("n_rows"), F.col("figure").cast("long").alias("figure"),
    )


def _job_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/corrgraph-jobs/{name}-{uuid.uuid4().hex}"


def write_clustering(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each valid clustering as one sorted text file in its own folder; return the lines.

    Files go to ``<out_dir>/submission_id=<id>/``. The returned rows are read
    back from the written files and numbered in text order.
    """
    out_dir = out_dir or _job_folder(spark, "write_clustering")
    _, good, _ = _valid(spark, root)
    lines = clustering_lines(good, KEYS)
    (
        lines.select(*KEYS, F.col("line").alias("value"))
        .repartition(*KEYS)
        .sortWithinPartitions(*KEYS, "value")
        .write.partitionBy(*KEYS)
        .text(out_dir)
    )
    written = spark.read.text(out_dir)
    if "submission_id" not in written.columns:  # no clustering was valid
        written = written.withColumn("submission_id", F.lit(None))
    back = written.select(F.col("submission_id").cast("long"), F.col("value").alias("line"))
    return numbered_lines(back, KEYS)


def greedy_matching(spark: SparkSession, root: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Maximal matching of the record graph in seeded edge order, written as one file of ``src,dst`` lines."""
    out_dir = out_dir or _job_folder(spark, "greedy_matching")
    matching = _greedy(read_edges(spark, root, RECORDS), seed=seed)
    write_matching(matching, f"{out_dir}/matching")
    return matching


def large_matching(spark: SparkSession, root: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Matching of the record graph with at least two thirds of the largest possible size, written as one file of ``src,dst`` lines."""
    matching = _large(read_edges(spark, root, RECORDS), seed=seed)
    write_matching(matching, f"{out_dir or _job_folder(spark, 'large_matching')}/matching")
    return matching


def clustering_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise precision and recall of each valid clustering against the records' true entities."""
    _, good, ok = _valid(spark, root)
    return sc.entity_accuracy(good, read_entities(spark, root), KEYS, ok)
