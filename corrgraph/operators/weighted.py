"""Clustering by signed weights: pairs with positive weights want to share a cluster, those with negative ones don't.

A clustering costs the positive weights of the pairs it separates and, without their sign, the negative weights of
those it joins. Pairs without a row cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.components import components
from corrgraph.operators.graph import label_edges
from corrgraph.session import stored

LEAST_GAIN = 1e-9


def signed_cost(weights: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, cost)`` of each clustering ``(*keys, vertex, cluster)`` under ``weights`` ``(src, dst, weight)``."""
    keys = list(keys)
    a = assignment.select(*keys, F.col("vertex").alias("src"), F.col("cluster").alias("x"))
    b = assignment.select(*keys, F.col("vertex").alias("dst"), F.col("cluster").alias("y"))
    wrong = F.greatest(F.when(F.col("x") == F.col("y"), -F.col("weight")).otherwise(F.col("weight")), F.lit(0))
    return weights.join(a, "src").join(b, [*keys, "dst"]).groupBy(*keys).agg(F.coalesce(F.sum(wrong), F.lit(0)).cast("double").alias("cost"))


def _pieces(weights: DataFrame, assignment: DataFrame) -> DataFrame:
    """Clusters divided into what positive weights hold together, named by the smallest vertex; the cost never rises."""
    likes = weights.where("weight > 0").select("src", "dst")
    inner = label_edges(likes, assignment).where("src_cluster = dst_cluster").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return assignment.join(components(inner), "vertex", "left").select("vertex", F.coalesce("component", "vertex").cast("string").alias("cluster"))


def cluster_by_weights(weights: DataFrame, start: DataFrame) -> DataFrame:
    """``(vertex, cluster)``, a clustering that no move of a single vertex can improve, no costlier than ``start``.

    ``weights`` ``(src, dst, weight)`` has each pair once. In each round every vertex looks for the cluster, or a new one of its own,
    that lowers the cost most; of neighbours that would both move, only the first in an order hashed for the round does,
    so that all gains add up. Clusters that positive weights don't hold together are split in between. A cluster is named by its smallest vertex.
    """
    sides = [F.struct(F.col(a).alias("vertex"), F.col(b).alias("neighbor"), "weight") for a, b in (("src", "dst"), ("dst", "src"))]
    near = stored(weights.where("src != dst").select(F.inline(F.array(*sides))))
    current, turn = stored(start.select("vertex", F.col("cluster").cast("string").alias("cluster"))), 0
    while True:
        current = stored(_pieces(weights, current))
        moved = False
        while True:
            turn += 1
            pull = near.join(current.toDF("neighbor", "target"), "neighbor").groupBy("vertex", "target").agg(F.sum("weight").alias("pull"))
            own = F.col("target") == F.col("cluster")
            best = F.max(F.when(~own, F.struct("pull", "target")))
            judged = pull.join(current, "vertex").groupBy("vertex").agg(F.coalesce(F.max(F.when(own, F.col("pull"))), F.lit(0)).alias("now"), best.alias("best"))
            alone = F.concat("vertex", F.lit(f" alone {turn}"))
            target = F.when(F.col("best.pull") > 0, F.col("best.target")).otherwise(alone)
            gain = F.greatest(F.coalesce("best.pull", F.lit(0)), F.lit(0)) - F.col("now")
            wishes = judged.where(gain > LEAST_GAIN).select("vertex", target.alias("target"), F.struct(F.xxhash64(F.lit(turn), "vertex").alias("hash"), "vertex").alias("rank"))
            wishes = stored(wishes)
            if wishes.isEmpty():
                break
            rivals = near.join(wishes.select(F.col("vertex").alias("neighbor"), F.col("rank").alias("other")), "neighbor").groupBy("vertex").agg(F.min("other").alias("other"))
            moves = wishes.join(rivals, "vertex", "left").where("other is null or rank < other").select("vertex", "target")
            current, moved = stored(current.join(moves, "vertex", "left").select("vertex", F.coalesce("target", "cluster").alias("cluster"))), True
        if not moved:
            names = current.groupBy("cluster").agg(F.min("vertex").alias("name"))
            return current.join(names, "cluster").select("vertex", F.col("name").alias("cluster"))


def votes(pairs: DataFrame, clusterings: DataFrame, key: str) -> DataFrame:
    """``(src, dst, weight)``: for each of ``pairs``, how many clusterings join it less how many separate it.

    A clustering has a vote where it lists both ends exactly once.
    """
    once = clusterings.groupBy(key, "vertex").agg(F.count("*").alias("n"), F.min("cluster").alias("cluster")).where("n = 1").drop("n")
    vote = F.when(F.col("src_cluster") == F.col("dst_cluster"), 1).otherwise(-1)
    cast = label_edges(pairs, once, [key]).groupBy("src", "dst").agg(F.sum(vote).alias("weight"))
    return pairs.join(cast, ["src", "dst"], "left").select("src", "dst", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
