"""Seeded starts: priorities, the one-hop minimum-priority labelling, and best of seeds.

The one-hop start labels every vertex with the lowest-priority vertex among
itself and its neighbours. It is one aggregate over the adjacency; all seeds
are carried side by side as columns, so the edges are joined once to label
and once to score, whatever the number of seeds.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrgraph.functions import degree_band, order_key, priority
from corrgraph.operators.graph import adjacency, degrees, how_many, vertices
from corrgraph.session import cut_lineage

DEFAULT_SEEDS = tuple(range(10))


def vertex_priorities(edges: DataFrame, seed: int = 0) -> DataFrame:
    """``(vertex, priority)`` for every end of the edge table."""
    return vertices(edges).select("vertex", priority(seed, F.col("vertex")).alias("priority"))


def stratified_priorities(edges: DataFrame, seed: int = 0) -> DataFrame:
    """``(vertex, band, priority)``: order by degree band, then priority, then id.

    Hubs fall into the highest bands and so become pivots last on
    heavy-tailed graphs.
    """
    return degrees(edges).select(
        "vertex",
        degree_band(F.col("degree")).alias("band"),
        priority(seed, F.col("vertex")).alias("priority"),
    )


def stratified_order(strat: DataFrame) -> DataFrame:
    """A ``(vertex, priority)`` table whose priority is the struct ``(band, priority)``."""
    return strat.select("vertex", F.struct("band", "priority").alias("priority"))


def _closed_neighbourhood(edges: DataFrame) -> DataFrame:
    """``(vertex, neighbor)`` over each vertex's neighbours and the vertex itself."""
    adj = adjacency(edges)
    own = vertices(edges).select("vertex", F.col("vertex").alias("neighbor"))
    return adj.unionByName(own)


def min_neighbor_clustering(edges: DataFrame, priorities: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """``(vertex, cluster)``: the lowest-priority vertex among itself and its neighbours.

    ``priorities`` is ``(vertex, priority)`` with any orderable priority;
    by default the seeded MD5 priority of ``seed``. Ties go to the lower id.
    Labels need not be closed: a vertex may name a cluster it is not in.
    """
    if priorities is None:
        starts = min_neighbor_starts(edges, [seed])
        return starts.select("vertex", F.col("c0").alias("cluster"))
    prio = priorities.select(F.col("vertex").alias("neighbor"), F.col("priority").alias("np"))
    joined = _closed_neighbourhood(edges).join(prio, "neighbor")
    return joined.groupBy("vertex").agg(
        F.min(order_key(F.col("np"), F.col("neighbor"))).alias("best")
    ).select("vertex", F.col("best.id").alias("cluster"))


CODE_BITS = 6
CODES_EACH = 10


def _rank_code(prio: Column) -> Column:
    """A priority's place in 6 bits: never smaller for an earlier priority, and finest among the earliest."""
    return F.least(F.lit(63), F.floor(4 * (60 - F.log2(prio + 1)))).cast("long")


def _packed(prios: Sequence[Column]) -> list[Column]:
    """The rank codes of all seeds, ten to a number."""
    groups = [prios[i : i + CODES_EACH] for i in range(0, len(prios), CODES_EACH)]
    return [
        functools.reduce(Column.bitwiseOR, [F.shiftleft(_rank_code(p), CODE_BITS * i) for i, p in enumerate(group)]).alias(f"codes{g}")
        for g, group in enumerate(groups)
    ]


def _code(i: int) -> Column:
    return F.shiftright(f"codes{i // CODES_EACH}", CODE_BITS * (i % CODES_EACH)).bitwiseAND(F.lit(63))


def min_neighbor_starts(
    edges: DataFrame,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    only: DataFrame | None = None,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """One-hop labels for several seeds at once: ``(vertex, c0, c1, ...)``.

    Column ``c{i}`` holds the label under ``seeds[i]``. Each vertex tells its neighbours its id and
    a short code of its priorities under all seeds. Where they meet, the best code leaves hardly more than one neighbour for each seed, and
    only among these are the full priorities compared. ``only`` (``vertex``) lists the
    vertices to label, by default all. Where vertices stand for classes of twins, ``firsts`` ``(vertex, k0, k1, ...)``
    holds the order keys of each class's first members, which give the labels.
    """
    every = vertices(edges).withColumnRenamed("vertex", "neighbor")
    known = firsts.withColumnRenamed("vertex", "neighbor") if firsts is not None else every.select(
        "neighbor", *_packed([priority(s, F.col("neighbor")) for s in seeds])
    )
    told = adjacency(edges).join(known, "neighbor")
    if firsts is not None:
        told = told.unionByName(known.withColumn("vertex", F.col("neighbor")))
    told = told.repartition("vertex")
    if only is not None:
        told = told.join(only, "vertex", "left_semi")
    n = range(len(seeds))
    if firsts is not None:
        keys = told.groupBy("vertex").agg(*[F.min(f"k{i}").alias(f"k{i}") for i in n])
    else:
        # asking for a neighbour here too lets both readers share the rows that were moved
        best = told.groupBy("vertex").agg(F.max("neighbor").alias("some"), *[F.max(_code(i)).alias(f"b{i}") for i in n]).where("some is not null").drop("some")

        def key(seed: int, column: str) -> Column:
            return order_key(priority(seed, F.col(column)), F.col(column))

        first = [F.min(F.when(_code(i) == F.col(f"b{i}"), key(s, "neighbor"))).alias(f"k{i}") for i, s in enumerate(seeds)]
        keys = told.join(best, "vertex").groupBy("vertex").agg(*first)
        keys = keys.select("vertex", *[F.least(f"k{i}", key(s, "vertex")).alias(f"k{i}") for i, s in enumerate(seeds)])
    return keys.select("vertex", *[F.col(f"k{i}.id").alias(f"c{i}") for i in n])


def side_by_side(starts: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """``starts`` ``(seed, vertex, cluster)`` as one row per vertex: ``(vertex, c0, c1, ...)``."""
    return starts.groupBy("vertex").agg(*[F.max(F.when(F.col("seed") == s, F.col("cluster"))).alias(f"c{i}") for i, s in enumerate(seeds)])


def score_starts(edges: DataFrame, starts: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """``(seed, n_clusters, disagreements)`` for wide labels ``(vertex, c0, c1, ...)``.

    The edges meet the labels in one pair of joins; internal edges for every
    seed are counted in one aggregate, and cluster sizes in one more.
    """
    spark = edges.sparkSession
    n = len(seeds)
    a = starts.select(F.col("vertex").alias("src"), *[F.col(f"c{i}").alias(f"a{i}") for i in range(n)])
    b = starts.select(F.col("vertex").alias("dst"), *[F.col(f"c{i}").alias(f"b{i}") for i in range(n)])
    le = edges.join(a, "src").join(b, "dst")
    inner = le.agg(
        how_many(le, "rows").alias("m"),
        *[how_many(le, "rows", F.col(f"a{i}") == F.col(f"b{i}")).alias(f"i{i}") for i in range(n)],
    )
    stack = ", ".join(f"{i}, i{i}" for i in range(n))
    inner_long = inner.selectExpr("m", f"stack({n}, {stack}) as (pos, internal)")
    members = [c for c in starts.columns if c == "members"]
    labels_long = starts.selectExpr(
        *members, f"stack({n}, {', '.join(f'{i}, c{i}' for i in range(n))}) as (pos, cluster)"
    )
    pairs = (
        labels_long.groupBy("pos", "cluster")
        .agg(how_many(labels_long, "members").alias("size"))
        .groupBy("pos")
        .agg(
            F.count(F.lit(1)).alias("n_clusters"),
            F.sum(F.expr("size * (size - 1) div 2")).cast("long").alias("pairs"),
        )
    )
    seed_rows = spark.createDataFrame([(i, int(s)) for i, s in enumerate(seeds)], "pos int, seed int")
    out = seed_rows.join(F.broadcast(inner_long), "pos", "left").join(pairs, "pos", "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    i = F.coalesce(F.col("internal"), F.lit(0))
    p = F.coalesce(F.col("pairs"), F.lit(0))
    return out.select(
        "pos",
        "seed",
        F.coalesce(F.col("n_clusters"), F.lit(0)).cast("long").alias("n_clusters"),
        (m - 2 * i + p).cast("long").alias("disagreements"),
    )


def score_seeds(edges: DataFrame, seeds: Sequence[int] = DEFAULT_SEEDS) -> DataFrame:
    """Cost of the one-hop start under each seed: ``(seed, n_clusters, disagreements)``."""
    starts = cut_lineage(min_neighbor_starts(edges, seeds))  # read three times
    return score_starts(edges, starts, seeds).select("seed", "n_clusters", "disagreements")


def pick_best(scores: list[tuple[int, int, int]]) -> tuple[int, int]:
    """``(position, seed)`` of the cheapest start; a tie goes to the earlier seed.

    ``scores`` rows are ``(position, seed, disagreements)``, one per seed.
    """
    best = min(scores, key=lambda r: (r[2], r[0]))
    return best[0], best[1]


def best_of_seeds(edges: DataFrame, seeds: Sequence[int] = DEFAULT_SEEDS) -> DataFrame:
    """The cheapest one-hop start: ``(vertex, cluster, seed)``.

    The per-seed costs (one row per seed) are the only values brought to the
    driver, to choose which label column to keep.
    """
    starts = cut_lineage(min_neighbor_starts(edges, seeds))
    scores = score_starts(edges, starts, seeds).select("pos", "seed", "disagreements").collect()
    pos, seed = pick_best([(r["pos"], r["seed"], r["disagreements"]) for r in scores])
    return starts.select("vertex", F.col(f"c{pos}").alias("cluster"), F.lit(seed).cast("int").alias("seed"))
