"""Bounded-memory summaries for graphs too large to count exactly.

All of them are Spark's built-in mergeable sketches, built per partition and
merged in the aggregate, so memory per task is fixed by the sketch size:

* distinct counts: HyperLogLog (``hll_sketch_agg``), relative error about
  ``1.04 / sqrt(2**lg_k)``; ``lg_k = 16`` gives 0.4 %.
* degree quantiles: KLL (``kll_sketch_agg_bigint``) over the degree column.
* heavy hubs: frequent items (``approx_top_k``) over the edge ends.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.graph import degrees, edge_ends

HLL_LG_K = 16


def approx_distinct(df: DataFrame, column: str, keys: Sequence[str] = (), lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of distinct values of ``column`` per key: ``(*keys, estimate)``."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)), F.lit(0)).cast("long").alias("estimate")
    )


def approx_vertex_count(edges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: ``n_vertices_estimate`` of the distinct ends of ``edges`` (0 when empty)."""
    return approx_distinct(edge_ends(edges), "vertex", lg_k=lg_k).select(
        F.col("estimate").alias("n_vertices_estimate")
    )


def approx_degree_quantiles(edges: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999), k: int = 16384) -> DataFrame:
    """``(q, degree)``: KLL quantiles of the vertex degrees.

    A KLL sketch with parameter ``k`` has normalised rank error about
    ``2.3 / k**0.94``; ``k = 16384`` keeps it near 0.03 % of the vertex count.
    """
    sketch = degrees(edges).agg(F.kll_sketch_agg_bigint(F.col("degree"), k).alias("s"))
    answers = [
        F.struct(
            F.lit(float(q)).alias("q"),
            F.kll_sketch_get_quantile_bigint(F.col("s"), F.lit(float(q))).cast("long").alias("degree"),
        )
        for q in qs
    ]
    return sketch.select(F.inline(F.array(*answers))).where(F.col("degree").isNotNull())


def heavy_hubs(edges: DataFrame, fraction: float = 0.001) -> DataFrame:
    """Vertices holding at least ``fraction`` of all edge ends: ``(vertex, degree_estimate)``.

    One pass with Spark's frequent-item sketch. The sketch tracks as many vertices as
    it takes for estimates within ``fraction / 10`` of all ends, so listing every estimate
    of at least ``0.95 * fraction`` keeps every true hub and no vertex below ``0.9 * fraction``.
    Spark tracks a million vertices at most, so a ``fraction`` below 0.00003 is refused.
    """
    tracked = math.ceil(0.75 * 3.5 * 10 / fraction)  # the sketch errs by 3.5 / (tracked / 0.75) of all ends
    if tracked > 1_000_000:
        raise ValueError(f"no sketch is exact enough for the fraction {fraction}")
    listed = math.ceil(1.2 / fraction)
    sketch = edge_ends(edges).agg(
        F.expr(f"approx_top_k(vertex, {listed}, {tracked})").alias("top"), F.count(F.lit(1)).alias("ends")
    )
    return (
        sketch.select(F.inline("top").alias("vertex", "degree_estimate"), "ends")
        .where(F.col("degree_estimate") >= F.col("ends") * F.lit(0.95 * fraction))
        .select("vertex", F.col("degree_estimate").cast("long"))
    )
