"""Estimates of the starts' costs from a sample of the vertices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.graph import degrees
from corrgraph.operators.seeding import DEFAULT_SEEDS, min_neighbor_starts
from corrgraph.session import cut_lineage


def estimate_seeds(edges: DataFrame, seeds: Sequence[int] = DEFAULT_SEEDS, share: float = 0.1, at_least: int = 10_000, draw: int = 0) -> DataFrame:
    """``(seed, estimate, chosen)``: the estimated cost of the one-hop start under each seed, and which seed to take.

    A ``share`` of the vertices is drawn by a hash, ``at_least`` so many, or all if there are no more. Pairs within clusters are counted
    among the drawn vertices and scaled up. Each edge belongs to its end of lower degree, so that a hub, drawn or
    not, hardly matters; edges within clusters are counted at the drawn vertices. Averaged over many draws the estimates are
    exact, and with all vertices drawn each one is.
    """
    ends = cut_lineage(degrees(edges))
    n_all = ends.count()
    part = 1.0 if n_all <= at_least else min(1.0, max(share, (at_least + 5 * math.sqrt(at_least)) / n_all))
    drawn = ends.select("vertex").where(F.pmod(F.xxhash64(F.lit(draw), "vertex"), F.lit(2**32)) < int(part * 2**32))
    drawn = cut_lineage(drawn)
    n = drawn.count()
    sides = [ends.toDF("src", "src_degree"), ends.toDF("dst", "dst_degree")]
    first = F.struct("src_degree", "src") < F.struct("dst_degree", "dst")
    owned = edges.where("src != dst").join(sides[0], "src").join(sides[1], "dst").select(
        F.when(first, F.col("src")).otherwise(F.col("dst")).alias("vertex"), F.when(first, F.col("dst")).otherwise(F.col("src")).alias("other")
    )
    owned = cut_lineage(owned.join(drawn, "vertex", "left_semi"))
    needed = drawn.unionByName(owned.select(F.col("other").alias("vertex"))).distinct()
    labels = cut_lineage(min_neighbor_starts(edges, seeds, only=needed))
    columns = [f"c{i}" for i in range(len(seeds))]
    here, there = labels.select("vertex", F.array(*columns).alias("here")), labels.select(F.col("vertex").alias("other"), F.array(*columns).alias("there"))
    met = owned.join(here, "vertex").join(there, "other")
    inner = met.agg(*[F.count_if(F.col("here")[i] == F.col("there")[i]).alias(c) for i, c in enumerate(columns)]).first()
    rows, loops = edges.agg(F.count("*"), F.count_if(F.col("src") == F.col("dst"))).first()
    listed = labels.join(drawn, "vertex", "left_semi").select(F.posexplode(F.array(*columns)).alias("i", "cluster"))
    sizes = listed.groupBy("i", "cluster").agg(F.count("*").alias("s"))
    pairs = {r.i: r.pairs for r in sizes.groupBy("i").agg(F.sum(F.expr("s * (s - 1) div 2")).alias("pairs")).collect()}
    more = n_all * (n_all - 1) / (n * (n - 1)) if n > 1 else 1.0
    found = [(int(s), float(rows - 2 * (loops + inner[i] * n_all / max(n, 1)) + pairs.get(i, 0) * more)) for i, s in enumerate(seeds)]
    best = min(found, key=lambda r: (r[1], r[0]))[0]
    return edges.sparkSession.createDataFrame([(*r, r[0] == best) for r in found], "seed int, estimate double, chosen boolean")
