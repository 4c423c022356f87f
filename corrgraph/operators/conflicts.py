"""A lower bound on the cost of any clustering, from conflicts that share no pair of vertices.

A conflict is a vertex with two neighbours that aren't neighbours of each other. Whatever a clustering does
with the three, it cuts one of the two edges or joins the missing pair. If no two conflicts share a pair, each
costs 1 of its own, so there are at most as many as the best clustering costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corrgraph.operators.graph import adjacency, simple_edges
from corrgraph.session import cut_lineage

DEALT = 1000


def _pairs_used(conflicts: DataFrame) -> DataFrame:
    """``(src, dst, key)``: the three pairs of each conflict."""
    ends = [("centre", "a"), ("centre", "b"), ("a", "b")]
    return conflicts.select(
        F.inline(F.array(*[F.struct(F.least(x, y).alias("src"), F.greatest(x, y).alias("dst")) for x, y in ends])), F.struct(*conflicts.columns).alias("key")
    )


def _disjoint(candidates: DataFrame, turn: int) -> DataFrame:
    """Those candidates that come first, in an order hashed for this turn, at all three of their pairs."""
    ranked = candidates.select(F.xxhash64(F.lit(turn), "centre", "a", "b").alias("rank"), "centre", "a", "b")
    pairs = _pairs_used(ranked.select("centre", "a", "b", "rank")).select("src", "dst", F.struct("key.rank", "key.centre", "key.a", "key.b").alias("key"))
    firsts = pairs.groupBy("src", "dst").agg(F.min("key").alias("key"))
    return firsts.groupBy("key").agg(F.count("*").alias("n")).where("n = 3").select("key.centre", "key.a", "key.b")


def disjoint_conflicts(edges: DataFrame) -> DataFrame:
    """``(centre, a, b)``: conflicts of the simple graph of which no two share a pair, and to which none can be added.

    At first every vertex puts its free edges into couples, dealt over groups, so that a hub's edges are used up without
    ever listing all its couples. When that no longer helps, the couples left are listed in full, and taken in turns until
    none is free. The choice depends on ids alone, not on the order, orientation or repeats of rows.
    """
    present = cut_lineage(simple_edges(edges))
    free, taken, turn, couples = present, present.select(F.col("src").alias("centre"), F.col("src").alias("a"), F.col("dst").alias("b")).where("false"), 0, None

    def open_(found: DataFrame) -> DataFrame:
        """Without couples that are neighbours, or whose missing pair was taken."""
        closed = present.unionByName(taken.select(F.col("a").alias("src"), F.col("b").alias("dst"))).toDF("a", "b")
        return found.join(closed, ["a", "b"], "left_anti").select("centre", "a", "b")

    def still_free(found: DataFrame, new: DataFrame) -> DataFrame:
        """Without conflicts that share a pair with one of ``new``."""
        hit = _pairs_used(found).join(_pairs_used(new).select("src", "dst"), ["src", "dst"], "left_semi").select("key.*").distinct()
        return found.join(hit, ["centre", "a", "b"], "left_anti")

    while True:
        ends = adjacency(free).toDF("centre", "end")
        degree = ends.groupBy("centre").agg(F.count("*").alias("degree"))
        left = degree.agg(F.coalesce(F.sum(F.expr("degree * (degree - 1) div 2")), F.lit(0))).first()[0]
        if not left or (couples is not None and 10 * left > 9 * couples):
            break
        couples, turn = left, turn + 1
        order = F.xxhash64(F.lit(turn), "centre", "end")
        dealt = ends.join(degree, "centre").select("centre", "end", order.alias("rank"), F.expr(f"pmod(xxhash64({turn}, end), degree div {DEALT} + 1)").alias("deal"))
        row = Window.partitionBy("centre", "deal").orderBy("rank", "end")
        couple = dealt.select("centre", "end", F.lead("end").over(row).alias("next"), F.row_number().over(row).alias("i")).where("i % 2 = 1 and next is not null")
        new = cut_lineage(_disjoint(open_(couple.select("centre", F.least("end", "next").alias("a"), F.greatest("end", "next").alias("b"))), turn))
        taken = cut_lineage(taken.unionByName(new))
        free = cut_lineage(free.join(_pairs_used(new).select("src", "dst"), ["src", "dst"], "left_anti"))

    ends = adjacency(free)
    rest = ends.toDF("centre", "a").join(ends.toDF("centre", "b"), "centre").where("a < b")
    rest = cut_lineage(open_(rest))
    while not rest.isEmpty():
        turn += 1
        new = cut_lineage(_disjoint(rest, turn))
        taken = cut_lineage(taken.unionByName(new))
        rest = cut_lineage(still_free(rest, new))
    return taken
