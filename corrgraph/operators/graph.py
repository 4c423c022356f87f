"""Graph preparation and statistics over edge tables ``(src, dst)``.

An edge table is a bag: every row is one undirected edge, repeats and
self-loops included. The vertex set is the set of ends, so there are no
isolated vertices. A vertex's degree counts row ends (a self-loop counts 2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corrgraph.functions import degree_band
from corrgraph.session import kept_by

ROWS_EACH = 500_000
ENDS_EACH = 1_000_000


def canonical_edges(df: DataFrame, a: str = "src", b: str = "dst", simple: bool = False) -> DataFrame:
    """Orient every edge smaller id first.

    Repeats and self-loops are kept (the cost of a clustering counts them);
    ``simple=True`` keeps each undirected pair once and drops self-loops.
    Rows with a missing end are not edges and are dropped.
    """
    ends = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    out = ends.select(
        F.least(F.col(a), F.col(b)).cast("long").alias("src"),
        F.greatest(F.col(a), F.col(b)).cast("long").alias("dst"),
    )
    if simple:
        out = out.where(F.col("src") != F.col("dst")).distinct()
    return out


def simple_edges(edges: DataFrame) -> DataFrame:
    """Each undirected pair once, self-loops removed."""
    return canonical_edges(edges, simple=True)


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge in one scan: ``(vertex, neighbor)``."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("vertex"), F.col("dst").alias("neighbor")),
                F.struct(F.col("dst").alias("vertex"), F.col("src").alias("neighbor")),
            )
        )
    )


def both_ways(edges: DataFrame) -> DataFrame:
    """Every edge row from each of its ends: ``(src, dst, given)``, where ``given`` marks the row as it was.

    A self-loop gives two rows. Counted edges keep their column ``rows``.
    """
    counted = [F.col(c) for c in edges.columns if c == "rows"]
    there = F.struct("src", "dst", *counted, F.lit(True).alias("given"))
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), *counted, F.lit(False).alias("given"))
    return edges.select(F.inline(F.array(there, back)))


def parts_for(edges: DataFrame, rows: int) -> int:
    """How many parts ``rows`` rows take, so that each fits a task's memory however large the table, and no core is idle."""
    return max(edges.sparkSession.sparkContext.defaultParallelism, rows // ENDS_EACH + 1)


def placed_ends(edges: DataFrame) -> DataFrame:
    """:func:`both_ways`, kept by ``src`` for steps that read the edges again and again; call ``unpersist`` on it when done."""
    return kept_by(both_ways(edges), "src", parts_for(edges, 2 * edges.count()))


def edge_ends(edges: DataFrame) -> DataFrame:
    """One row per edge end: ``(vertex)``; a self-loop gives two rows."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex"))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ends of the edge table: ``(vertex)``."""
    return edge_ends(edges).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """``(vertex, degree)``: incident row ends, repeats counting, a self-loop counting 2."""
    return edge_ends(edges).groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def how_many(df: DataFrame, column: str, where: Column | None = None) -> Column:
    """The number of rows, or the sum of ``column`` where ``df`` holds counts in it instead of single rows."""
    n = F.col(column) if column in df.columns else F.lit(1)
    return F.coalesce(F.sum(n if where is None else F.when(where, n)), F.lit(0)).cast("long")


def graph_stats(edges: DataFrame) -> DataFrame:
    """One row: ``n_vertices, n_edges, max_degree`` (zeros for an empty table)."""
    return degrees(edges).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.sum("degree"), F.lit(0)).cast("long").alias("ends"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("long").alias("max_degree"),
    ).select(
        "n_vertices",
        F.expr("ends div 2").alias("n_edges"),
        "max_degree",
    )


def edge_quality(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """One row counting the dirt of a raw edge table.

    ``n_rows``; ``n_pairs``, distinct pairs after orientation; ``n_repeats``;
    ``n_reversed``, distinct pairs seen in both orientations; ``n_self_loops``,
    rows with equal ends. One shuffle groups rows by oriented pair, in more parts the more rows there are:
    hardly any rows fold into one, so a part's memory is that of its rows.
    """
    oriented = df_oriented_with_direction(edges, a, b)
    pairs = (
        oriented.repartition(oriented.count() // ROWS_EACH + 1, "src", "dst")
        .groupBy("src", "dst")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("forward").alias("forward"),
            F.max("backward").alias("backward"),
        )
    )
    agg = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("forward") & F.col("backward")).alias("n_reversed"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("n_self_loops"),
    )
    return agg.select(
        "n_rows",
        "n_pairs",
        (F.col("n_rows") - F.col("n_pairs")).alias("n_repeats"),
        "n_reversed",
        "n_self_loops",
    )


def df_oriented_with_direction(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Oriented rows with flags telling which way the raw row pointed."""
    return edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.least(a, b).alias("src"),
        F.greatest(a, b).alias("dst"),
        (F.col(a) < F.col(b)).alias("forward"),
        (F.col(a) > F.col(b)).alias("backward"),
    )


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Oriented pairs occurring in two or more rows: ``(src, dst, n)``."""
    return (
        canonical_edges(edges)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def degree_bands(edges: DataFrame) -> DataFrame:
    """Vertices per power-of-two degree band: ``(band, n_vertices, min_degree, max_degree)``."""
    return (
        degrees(edges)
        .withColumn("band", degree_band(F.col("degree")))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_vertices"),
            F.min("degree").alias("min_degree"),
            F.max("degree").alias("max_degree"),
        )
    )


def top_hubs(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-degree vertices, ties to the lower id: ``(rank, vertex, degree)``.

    The top-k is taken with a bounded per-partition heap before ranking, so
    only ``k`` rows per partition ever meet in one task.
    """
    top = degrees(edges).orderBy(F.desc("degree"), F.asc("vertex")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("vertex"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vertex", "degree")


def hub_vertices(edges: DataFrame, max_degree: int = 50_000) -> DataFrame:
    """Vertices with degree strictly above ``max_degree``: ``(vertex, degree)``.

    At most ``2 * n_edges / max_degree`` rows, so the result is small enough to
    broadcast when the limit is large.
    """
    return degrees(edges).where(F.col("degree") > F.lit(max_degree))


def label_edges(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach both ends' clusters to every edge, per clustering key.

    ``assignment`` has columns ``*keys, vertex, cluster`` with one row per
    vertex and key. Returns ``*keys, src, dst, src_cluster, dst_cluster``, one
    row per edge row and key. Two equi-joins; adaptive execution broadcasts
    the assignment when it is small and splits hub-skewed partitions otherwise.
    Counted edges keep their column ``rows``.
    """
    keys = list(keys)
    counted = [c for c in edges.columns if c == "rows"]
    a = assignment.select(*keys, F.col("vertex").alias("src"), F.col("cluster").alias("src_cluster"))
    b = assignment.select(*keys, F.col("vertex").alias("dst"), F.col("cluster").alias("dst_cluster"))
    return edges.join(a, "src").join(b, [*keys, "dst"]).select(
        *keys, "src", "dst", "src_cluster", "dst_cluster", *counted
    )
