"""Checking clusterings and matchings produced elsewhere.

Checks return the offending rows; verdicts return one row per submission with
the first failure in a fixed order and null figures when invalid, so one bad
submission never stops the others. Submissions are keyed by ``keys`` (for
example ``submission_id``); ``groups`` lists every submission to report on,
including those without any rows.

Failure codes: ``duplicate_vertex``, ``vertex_set_mismatch`` for clusterings;
``duplicate_edge``, ``not_in_graph``, ``shared_vertex`` for matchings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.graph import canonical_edges, vertices
from corrgraph.operators.scoring import cluster_count, vertex_formula_total
from corrgraph.session import cut_lineage


def _all_submissions(groups: DataFrame, keys: Sequence[str]) -> Column:
    """All submissions of ``groups`` as one array."""
    return groups.select(*keys).distinct().agg(F.collect_list(F.struct(*keys))).scalar()


def _submissions_by_vertex(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``(vertex, name)``: for each vertex, the array of submissions that have it in ``rows``."""
    return rows.groupBy("vertex").agg(F.collect_set(F.struct(*keys)).alias(name))


def _without(submissions: Column, taken: str) -> Column:
    return F.when(F.col(taken).isNull(), submissions).otherwise(F.array_except(submissions, F.col(taken)))


def duplicate_vertices(assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Vertices listed twice or more, even with equal labels: ``(*keys, vertex, n)``."""
    return (
        assignment.groupBy(*keys, "vertex")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def vertex_mismatches(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Graph vertices a clustering leaves out (``missing``) and listed non-vertices (``extra``).

    Returns ``(*keys, vertex, side)``. Each vertex is read once, whatever the number of submissions.
    """
    keys = list(keys)
    graph = vertices(edges)
    listed = assignment.select(*keys, "vertex").distinct()
    extra = listed.join(graph, "vertex", "left_anti").select(*keys, "vertex", F.lit("extra").alias("side"))
    if keys:
        lists = _submissions_by_vertex(listed, keys, "lists")
        rest = _without(_all_submissions(groups if groups is not None else assignment, keys), "lists")
        missing = graph.join(lists, "vertex", "left").select("vertex", F.explode(rest).alias("submission"))
        missing = missing.select("submission.*", "vertex")
    else:
        missing = graph.join(listed, "vertex", "left_anti")
    return missing.withColumn("side", F.lit("missing")).unionByName(extra)


def clustering_checks(edges: DataFrame, assignment: DataFrame, keys: Sequence[str], groups: DataFrame) -> DataFrame:
    """Per submission: ``(*keys, valid, failure)`` without scoring anything."""
    keys = list(keys)
    graph = vertices(edges).withColumn("in_graph", F.lit(True))
    n_graph = graph.agg(F.count(F.lit(1)).alias("n_graph"))
    per_vertex = assignment.groupBy(*keys, "vertex").agg(F.count(F.lit(1)).alias("n"))
    listed = per_vertex.join(graph, "vertex", "left").groupBy(*keys).agg(
        F.count_if(F.col("n") >= 2).alias("dups"),
        F.count_if(F.col("in_graph").isNotNull()).alias("in_graph"),
        F.count_if(F.col("in_graph").isNull()).alias("extra"),
    )
    out = groups.select(*keys).distinct().join(listed, keys, "left").crossJoin(F.broadcast(n_graph))
    dups = F.coalesce("dups", F.lit(0))
    missing = F.col("n_graph") - F.coalesce("in_graph", F.lit(0))
    extra = F.coalesce("extra", F.lit(0))
    failure = (
        F.when(dups > 0, F.lit("duplicate_vertex"))
        .when((missing > 0) | (extra > 0), F.lit("vertex_set_mismatch"))
        .otherwise(F.lit(None).cast("string"))
    )
    return out.select(*keys, failure.alias("failure")).select(
        *keys, F.col("failure").isNull().alias("valid"), "failure"
    )


def valid_assignments(edges: DataFrame, assignment: DataFrame, keys: Sequence[str], groups: DataFrame) -> DataFrame:
    """The rows of the submissions that pass both clustering checks."""
    checks = clustering_checks(edges, assignment, keys, groups)
    return assignment.join(checks.where("valid").select(*keys), list(keys), "left_semi")


def verify_clustering(edges: DataFrame, assignment: DataFrame, keys: Sequence[str], groups: DataFrame) -> DataFrame:
    """Verdict per submission: ``(*keys, valid, failure, n_clusters, disagreements)``.

    Duplicates are checked first, then the vertex set. Valid submissions get
    their number of clusters and their cost by the per-vertex formula (half
    the sum of ``(size - 1 - same) + (degree - same)``).
    """
    keys = list(keys)
    checks = cut_lineage(clustering_checks(edges, assignment, keys, groups))  # one row per submission, used four times
    ok = checks.where("valid").select(*keys)
    good = assignment.join(ok, keys, "left_semi")
    n_clusters = cluster_count(good, keys, groups=ok)
    cost = vertex_formula_total(edges, good, keys, groups=ok)
    return checks.join(n_clusters, keys, "left").join(cost, keys, "left").select(
        *keys, "valid", "failure", "n_clusters", "disagreements"
    )


def orient_pairs(matching: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Matched pairs smaller id first: ``(*keys, src, dst)``."""
    return matching.select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))


def duplicate_matches(matching: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pairs repeated after orientation: ``(*keys, src, dst, n)``."""
    return (
        orient_pairs(matching, keys)
        .groupBy(*keys, "src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def foreign_matches(edges: DataFrame, matching: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct matched pairs that are not edges of the graph: ``(*keys, src, dst)``."""
    graph_pairs = canonical_edges(edges).distinct()
    foreign = orient_pairs(matching, keys).distinct().join(graph_pairs, ["src", "dst"], "left_anti")
    return foreign.select(*keys, "src", "dst")


def conflicting_vertices(matching: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Vertices that are an end of two or more pair rows: ``(*keys, vertex, degree)``."""
    ends = matching.select(*keys, F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.groupBy(*keys, "vertex").agg(F.count(F.lit(1)).alias("degree")).where(F.col("degree") >= 2)


def verify_matching(edges: DataFrame, matching: DataFrame, keys: Sequence[str], groups: DataFrame) -> DataFrame:
    """Verdict per submission: ``(*keys, valid, failure, size)``. Maximality is not checked."""
    keys = list(keys)
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(name, F.lit(True))

    dup = flag(duplicate_matches(matching, keys), "has_dup")
    foreign = flag(foreign_matches(edges, matching, keys), "has_foreign")
    shared = flag(conflicting_vertices(matching, keys), "has_shared")
    size = matching.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    out = (
        groups.select(*keys).distinct()
        .join(dup, keys, "left")
        .join(foreign, keys, "left")
        .join(shared, keys, "left")
        .join(size, keys, "left")
    )
    failure = (
        F.when(F.col("has_dup"), F.lit("duplicate_edge"))
        .when(F.col("has_foreign"), F.lit("not_in_graph"))
        .when(F.col("has_shared"), F.lit("shared_vertex"))
        .otherwise(F.lit(None).cast("string"))
    )
    return out.select(*keys, failure.alias("failure"), F.coalesce("rows", F.lit(0)).alias("rows")).select(
        *keys,
        F.col("failure").isNull().alias("valid"),
        "failure",
        F.when(F.col("failure").isNull(), F.col("rows")).cast("long").alias("size"),
    )


def unmatched_free_edges(edges: DataFrame, matching: DataFrame, keys: Sequence[str], valid: DataFrame) -> DataFrame:
    """Graph pairs whose two ends are both unmatched, per valid matching: ``(*keys, src, dst)``.

    A matching is maximal exactly when it has no rows here. ``valid`` lists the submissions to check.
    The graph's pairs are joined once, whatever their number.
    """
    keys = list(keys)
    matched = matching.join(valid.select(*keys), keys, "left_semi").select(
        *keys, F.explode(F.array("src", "dst")).alias("vertex")
    )
    taken = _submissions_by_vertex(matched, keys, "taken")
    free = (
        canonical_edges(edges, simple=True)
        .join(taken.select(F.col("vertex").alias("src"), F.col("taken").alias("src_taken")), "src", "left")
        .join(taken.select(F.col("vertex").alias("dst"), F.col("taken").alias("dst_taken")), "dst", "left")
        .withColumn("free", _without(_all_submissions(valid, keys), "src_taken"))
        .select("src", "dst", F.explode(_without(F.col("free"), "dst_taken")).alias("submission"))
    )
    return free.select("submission.*", "src", "dst")
