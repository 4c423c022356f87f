"""Scoring clusterings by correlation-clustering disagreements.

Every function takes an edge table (a bag, oriented or not) and an assignment
``(*keys, vertex, cluster)`` holding one row per graph vertex and key, so that
many clusterings (submissions, seeds) are scored in one plan. ``groups`` is the
table of keys to report on; keys without edges still get a row of zeros.

Edges may come counted, with a column ``rows``, and vertices may stand for
several, with a column ``members`` in the assignment (see :mod:`corrgraph.operators.twins`).

With ``m`` edge rows, ``I`` of them inside clusters, the objective is
``m - 2*I + sum(size*(size-1)/2)``: negative edges are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.graph import how_many, label_edges


def _groups(assignment: DataFrame, keys: Sequence[str], groups: DataFrame | None) -> DataFrame | None:
    if not keys:
        return None
    if groups is not None:
        return groups.select(*keys).distinct()
    return assignment.select(*keys).distinct()


def _on_groups(result: DataFrame, keys: Sequence[str], groups: DataFrame | None, zero_cols: Sequence[str]) -> DataFrame:
    """Left-join per-key results onto the key universe, turning absent rows into zeros."""
    if groups is None:
        return result
    joined = groups.join(result, list(keys), "left")
    return joined.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_cols])


def cluster_sizes(assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Members per cluster: ``(*keys, cluster, size)``."""
    return assignment.groupBy(*keys, "cluster").agg(how_many(assignment, "members").alias("size"))


def cluster_count(assignment: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Exact number of distinct labels: ``(*keys, n_clusters)``."""
    res = assignment.groupBy(*keys).agg(F.count_distinct("cluster").alias("n_clusters"))
    return _on_groups(res, keys, _groups(assignment, keys, groups), ["n_clusters"])


def _edge_counts(edges: DataFrame, assignment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``m`` labelled edge rows and ``internal`` rows with equal end labels."""
    le = label_edges(edges, assignment, keys)
    return le.groupBy(*keys).agg(
        how_many(le, "rows").alias("m"),
        how_many(le, "rows", F.col("src_cluster") == F.col("dst_cluster")).alias("internal"),
    )


def _pair_counts(assignment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``pairs``, the number of vertex pairs sharing a cluster."""
    return cluster_sizes(assignment, keys).groupBy(*keys).agg(
        F.coalesce(F.sum(F.expr("size * (size - 1) div 2")), F.lit(0)).cast("long").alias("pairs")
    )


def cut_edges(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Edge rows whose ends carry different labels: ``(*keys, cut_edges)``."""
    le = label_edges(edges, assignment, keys)
    res = le.groupBy(*keys).agg(F.count_if(F.col("src_cluster") != F.col("dst_cluster")).alias("cut_edges"))
    return _on_groups(res, keys, _groups(assignment, keys, groups), ["cut_edges"])


def internal_edges(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edge rows inside each cluster, zero for clusters without any: ``(*keys, cluster, internal_edges)``."""
    keys = list(keys)
    le = label_edges(edges, assignment, keys)
    inner = (
        le.where(F.col("src_cluster") == F.col("dst_cluster"))
        .groupBy(*keys, F.col("src_cluster").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("internal_edges"))
    )
    sizes = cluster_sizes(assignment, keys)
    return sizes.join(inner, [*keys, "cluster"], "left").select(
        *keys, "cluster", F.coalesce("internal_edges", F.lit(0)).alias("internal_edges")
    )


def missing_pairs(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Non-adjacent pairs per cluster: ``(*keys, cluster, size, missing_pairs)``.

    ``size*(size-1)/2 - internal_edges`` in exact 64-bit arithmetic; negative
    when repeats or self-loops sit inside the cluster.
    """
    keys = list(keys)
    inner = internal_edges(edges, assignment, keys)
    sizes = cluster_sizes(assignment, keys)
    return sizes.join(inner, [*keys, "cluster"]).select(
        *keys,
        "cluster",
        "size",
        (F.expr("size * (size - 1) div 2") - F.col("internal_edges")).alias("missing_pairs"),
    )


def disagreements(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """The objective per key: ``(*keys, cut_edges, missing_pairs, disagreements)``.

    One aggregate over the labelled edges and one over cluster sizes, joined
    on the key; nothing is collected.
    """
    keys = list(keys)
    counts = _edge_counts(edges, assignment, keys)
    pairs = _pair_counts(assignment, keys)
    g = _groups(assignment, keys, groups)
    if g is None:
        joined = counts.crossJoin(pairs)
    else:
        joined = g.join(counts, keys, "left").join(pairs, keys, "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    i = F.coalesce(F.col("internal"), F.lit(0))
    p = F.coalesce(F.col("pairs"), F.lit(0))
    return joined.select(
        *keys,
        (m - i).cast("long").alias("cut_edges"),
        (p - i).cast("long").alias("missing_pairs"),
        (m - 2 * i + p).cast("long").alias("disagreements"),
    )


def labelled_ends(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per edge end: ``(*keys, vertex, cluster, other_cluster)``."""
    keys = list(keys)
    le = label_edges(edges, assignment, keys)
    return le.select(
        *keys,
        F.inline(
            F.array(
                F.struct(
                    F.col("src").alias("vertex"),
                    F.col("src_cluster").alias("cluster"),
                    F.col("dst_cluster").alias("other_cluster"),
                ),
                F.struct(
                    F.col("dst").alias("vertex"),
                    F.col("dst_cluster").alias("cluster"),
                    F.col("src_cluster").alias("other_cluster"),
                ),
            )
        ),
    )


def with_sizes(assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The assignment with its cluster's size: ``(*keys, vertex, cluster, size)``."""
    keys = list(keys)
    return assignment.join(cluster_sizes(assignment, keys), [*keys, "cluster"])


def same_cluster_degree(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per vertex: ``(*keys, vertex, cluster, size, degree, same)``.

    ``degree`` counts row ends; ``same`` counts those whose other end carries
    the vertex's own label (a self-loop counts 2).
    """
    keys = list(keys)
    ends = labelled_ends(edges, assignment, keys)
    per_vertex = ends.groupBy(*keys, "vertex").agg(
        F.count(F.lit(1)).alias("degree"),
        F.count_if(F.col("cluster") == F.col("other_cluster")).alias("same"),
    )
    return with_sizes(assignment, keys).join(per_vertex, [*keys, "vertex"], "left").select(
        *keys,
        "vertex",
        "cluster",
        "size",
        F.coalesce("degree", F.lit(0)).alias("degree"),
        F.coalesce("same", F.lit(0)).alias("same"),
    )


def vertex_disagreements(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-vertex cost ``(size - 1 - same) + (degree - same)``: ``(*keys, vertex, disagreements)``.

    Half the sum over vertices equals :func:`disagreements`.
    """
    keys = list(keys)
    scd = same_cluster_degree(edges, assignment, keys)
    return scd.select(
        *keys,
        "vertex",
        ((F.col("size") - 1 - F.col("same")) + (F.col("degree") - F.col("same"))).alias("disagreements"),
    )


def vertex_formula_total(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """The verifier's total: half the sum of per-vertex costs, ``(*keys, disagreements)``."""
    keys = list(keys)
    res = vertex_disagreements(edges, assignment, keys).groupBy(*keys).agg(
        F.expr("coalesce(sum(disagreements), 0) div 2").cast("long").alias("disagreements")
    )
    return _on_groups(res, keys, _groups(assignment, keys, groups), ["disagreements"])


def cluster_report(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per cluster: ``(*keys, cluster, size, internal_edges, missing_pairs, cut_edges)``.

    ``cut_edges`` counts rows with exactly one end in the cluster, so per key
    they sum to twice the clustering's cut edges.
    """
    keys = list(keys)
    le = label_edges(edges, assignment, keys)
    touched = le.select(
        *keys,
        F.explode(
            F.when(
                F.col("src_cluster") == F.col("dst_cluster"),
                F.array(F.struct(F.col("src_cluster").alias("cluster"), F.lit(1).alias("inner"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("src_cluster").alias("cluster"), F.lit(0).alias("inner")),
                    F.struct(F.col("dst_cluster").alias("cluster"), F.lit(0).alias("inner")),
                )
            )
        ).alias("t"),
    ).select(*keys, "t.cluster", "t.inner")
    per_cluster = touched.groupBy(*keys, "cluster").agg(
        F.sum("inner").cast("long").alias("internal_edges"),
        F.sum(1 - F.col("inner")).cast("long").alias("cut_edges"),
    )
    sizes = cluster_sizes(assignment, keys)
    out = sizes.join(per_cluster, [*keys, "cluster"], "left")
    inner = F.coalesce("internal_edges", F.lit(0))
    return out.select(
        *keys,
        "cluster",
        "size",
        inner.alias("internal_edges"),
        (F.expr("size * (size - 1) div 2") - inner).alias("missing_pairs"),
        F.coalesce("cut_edges", F.lit(0)).alias("cut_edges"),
    )


def clustering_summary(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """One quality line per key.

    ``n_vertices, n_edges, n_clusters, largest_cluster, singletons,
    disagreements, singleton_cost``; ``singleton_cost`` is the cost of leaving
    every vertex alone, ``n_edges - 2 * self_loop_rows``.
    """
    keys = list(keys)
    g = _groups(assignment, keys, groups)
    sizes = cluster_sizes(assignment, keys).groupBy(*keys).agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_vertices"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.coalesce(F.max("size"), F.lit(0)).cast("long").alias("largest_cluster"),
        F.count_if(F.col("size") == 1).alias("singletons"),
    )
    graph = edges.agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_if(F.col("src") == F.col("dst")).alias("loops"),
    )
    cost = disagreements(edges, assignment, keys, groups=g)
    if g is None:
        base = sizes.crossJoin(graph).crossJoin(cost)
    else:
        base = g.join(sizes, keys, "left").crossJoin(F.broadcast(graph)).join(cost, keys, "left")
    return base.select(
        *keys,
        F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
        F.col("n_edges").cast("long").alias("n_edges"),
        F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters"),
        F.coalesce("largest_cluster", F.lit(0)).cast("long").alias("largest_cluster"),
        F.coalesce("singletons", F.lit(0)).cast("long").alias("singletons"),
        F.coalesce("disagreements", F.lit(0)).cast("long").alias("disagreements"),
        (F.col("n_edges") - 2 * F.col("loops")).cast("long").alias("singleton_cost"),
    )


def entity_accuracy(assignment: DataFrame, entities: DataFrame, keys: Sequence[str], groups: DataFrame) -> DataFrame:
    """Pairwise precision and recall of clusterings of records against ``entities`` ``(record_id, entity_id)``.

    One row for each of ``groups``. Records without a known entity don't count. Pairs are
    counted from group sizes, so no pair of records is ever listed.
    """
    keys = list(keys)
    known = assignment.join(entities.where("entity_id is not null").withColumnRenamed("record_id", "vertex"), "vertex")
    out = groups.select(*keys)
    of = {"same_cluster_pairs": ["cluster"], "same_entity_pairs": ["entity_id"], "shared_pairs": ["cluster", "entity_id"]}
    for name, by in of.items():
        sizes = known.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias("n"))
        pairs = sizes.groupBy(*keys).agg(F.sum(F.expr("n * (n - 1) div 2")).alias(name))
        out = out.join(pairs, keys, "left").fillna(0, [name])
    return out.select(
        "*", F.try_divide("shared_pairs", "same_cluster_pairs").alias("precision"),
        F.try_divide("shared_pairs", "same_entity_pairs").alias("recall"),
    )
