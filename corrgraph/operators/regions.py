"""Refinement of each independent region of a clustering on its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.components import components
from corrgraph.operators.refine import apply_moves, propose_moves
from corrgraph.operators.scoring import disagreements
from corrgraph.session import cut_lineage


def regions(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, vertex, cluster, region)``: vertices share a region if edges and shared clusters lead from one to the other.

    The edges are connected once for all clusterings. For each of them, only the components
    that its clusters tie together are left to connect.
    """
    keys = list(keys)
    parts = cut_lineage(components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    placed = cut_lineage(assignment.select(*keys, "vertex", "cluster").join(parts, "vertex"))
    least = placed.groupBy(*keys, "cluster").agg(F.min("component").alias("b"))
    tied = placed.join(least, [*keys, "cluster"]).select(*keys, F.col("component").alias("a"), "b").distinct()
    whole = components(tied, keys).withColumnsRenamed({"vertex": "part", "component": "region"})
    return placed.withColumnRenamed("component", "part").join(whole, [*keys, "part"]).select(*keys, "vertex", "cluster", "region")


def refine_regions(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = (), rule: str = "standard", max_sweeps: int = 3) -> DataFrame:
    """``(*keys, vertex, cluster)`` after up to ``max_sweeps`` sweeps in each region, kept where they lower that region's cost.

    A region's first rejected sweep ends it, and later sweeps leave it out. Costs are compared by joins, so there may be
    any number of regions.
    """
    keys = list(keys)
    by = [*keys, "region"]
    active = cut_lineage(regions(edges, assignment, keys))
    costs = cut_lineage(disagreements(edges, active, by).select(*by, F.col("disagreements").alias("cost")))
    done = []
    for _ in range(max_sweeps):
        tried = cut_lineage(apply_moves(active, propose_moves(edges, active, rule, by), by))
        now = disagreements(edges, tried, by).select(*by, F.col("disagreements").alias("now"))
        costs = cut_lineage(costs.join(now, by).where("now < cost").select(*by, F.col("now").alias("cost")))
        done.append(active.join(costs, by, "left_anti").select(*keys, "vertex", "cluster"))
        active = cut_lineage(tried.join(costs, by, "left_semi"))
        if active.isEmpty():
            break
    out = active.select(*keys, "vertex", "cluster")
    for part in done:
        out = out.unionByName(part)
    return out
