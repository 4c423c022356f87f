"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.storage import saved


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` ``(a, b)`` that isn't its component's smallest, the root.

    Each round hangs larger neighbours, then smaller ones, onto a node's smallest
    neighbour, until only stars are left. A node with very many links costs no more than
    its rows: minimums are combined before the shuffle, and the joins read stored
    tables on both sides, so that Spark can split a large key.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.toDF("root", "node"))
        lowest = saved(both.groupBy("node").agg(F.min("root").alias("low")))
        larger = saved(
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = saved(larger.groupBy("node").agg(F.min("root").alias("low")))
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = saved(lowest.toDF("node", "root").unionByName(smaller).distinct())
