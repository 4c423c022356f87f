"""Greedy maximal matching in seeded edge-priority order.

The sequential rule scans pairs in priority order and takes each pair whose
two ends are still free. Its result is found in parallel rounds: every vertex
nominates its lowest-priority live edge; an edge nominated by both its ends is
taken; edges touching a matched vertex die. The lowest live edge overall is
always taken, so every round makes progress, and the number of rounds is
logarithmic with high probability (Blelloch, Fineman and Shun).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.functions import edge_priority
from corrgraph.operators.graph import adjacency, simple_edges
from corrgraph.operators.pivot import RoundLimitExceeded
from corrgraph.session import cut_lineage


def greedy_matching(edges: DataFrame, seed: int = 0, max_rounds: int = 100) -> DataFrame:
    """Maximal matching ``(src, dst)``, ``src < dst``, of the simple version of ``edges``.

    Raises :class:`RoundLimitExceeded` instead of returning a partial matching.
    """
    live = cut_lineage(
        simple_edges(edges).select(
            "src",
            "dst",
            F.struct(edge_priority(seed, F.col("src"), F.col("dst")).alias("p"), "src", "dst").alias("key"),
        )
    )
    spark = edges.sparkSession
    taken_parts: list[DataFrame] = []
    n_live = live.count()
    r = 0
    while n_live > 0:
        r += 1
        if r > max_rounds:
            raise RoundLimitExceeded(f"greedy matching needs more than {max_rounds} rounds")
        ends = live.select(F.explode(F.array("src", "dst")).alias("vertex"), "key")
        nominated = ends.groupBy("vertex").agg(F.min("key").alias("key"))
        taken = cut_lineage(
            nominated.groupBy("key")
            .agg(F.count(F.lit(1)).alias("votes"))
            .where(F.col("votes") == 2)
            .select(F.col("key.src").alias("src"), F.col("key.dst").alias("dst"))
        )
        matched = taken.select(F.explode(F.array("src", "dst")).alias("vertex"))
        live = cut_lineage(
            live.join(matched.withColumnRenamed("vertex", "src"), "src", "left_anti").join(
                matched.withColumnRenamed("vertex", "dst"), "dst", "left_anti"
            )
        )
        taken_parts.append(taken)
        n_live = live.count()
    if not taken_parts:
        return spark.createDataFrame([], "src long, dst long")
    out = taken_parts[0]
    for part in taken_parts[1:]:
        out = out.unionByName(part)
    return out


def large_matching(edges: DataFrame, seed: int = 0, max_rounds: int = 200) -> DataFrame:
    """A matching ``(src, dst)`` with at least two thirds of the largest possible number of pairs.

    It starts from the greedy matching. A matched pair whose ends each have a free neighbour, two different ones, gives way
    to two pairs. Each round makes all such exchanges that come first, in an order hashed for the round, at both
    free vertices. Without any exchange left, no path of three pairs can enlarge the matching, which proves
    the two thirds. Raises :class:`RoundLimitExceeded` instead of returning an unfinished matching.
    """
    pairs = cut_lineage(simple_edges(edges))
    near = cut_lineage(adjacency(pairs))
    matching = cut_lineage(greedy_matching(edges, seed, max_rounds))
    for turn in range(max_rounds):
        matched = cut_lineage(matching.select(F.explode(F.array("src", "dst")).alias("vertex")))
        free = near.join(matched, "vertex", "left_semi").join(matched.toDF("neighbor"), "neighbor", "left_anti")
        # the first and the last free neighbour are two different ones if there are two
        ranked = F.struct(F.xxhash64(F.lit(turn), "neighbor").alias("rank"), "neighbor")
        some = cut_lineage(free.groupBy("vertex").agg(F.min(ranked)["neighbor"].alias("first"), F.max(ranked)["neighbor"].alias("last")))
        both = matching.join(some.toDF("src", "a", "a2"), "src").join(some.toDF("dst", "d", "d2"), "dst")
        chosen = (
            F.when(F.col("a") != F.col("d"), F.struct("a", "d"))
            .when(F.col("a") != F.col("d2"), F.struct("a", F.col("d2").alias("d")))
            .when(F.col("a2") != F.col("d"), F.struct(F.col("a2").alias("a"), "d"))
        )
        offers = both.select("src", "dst", chosen.alias("to")).where("to is not null").select("src", "dst", "to.a", "to.d")
        key = F.struct(F.xxhash64(F.lit(turn), "src", "dst").alias("rank"), "src", "dst", "a", "d")
        firsts = offers.select(F.explode(F.array("a", "d")).alias("vertex"), key.alias("key")).groupBy("vertex").agg(F.min("key").alias("key"))
        swaps = cut_lineage(firsts.groupBy("key").agg(F.count("*").alias("n")).where("n = 2").select("key.*"))
        if swaps.isEmpty():
            return matching
        new = swaps.select(F.inline(F.array(F.struct(F.least("src", "a").alias("src"), F.greatest("src", "a").alias("dst")), F.struct(F.least("dst", "d").alias("src"), F.greatest("dst", "d").alias("dst")))))
        matching = cut_lineage(matching.join(swaps, ["src", "dst"], "left_anti").unionByName(new))
    raise RoundLimitExceeded(f"the matching can still grow after {max_rounds} rounds")
