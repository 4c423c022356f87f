"""True pivot clustering (the 3-approximation of Ailon, Charikar and Newman).

The sequential rule takes vertices in priority order; an unassigned vertex
becomes a pivot and takes its unassigned neighbours. The pivots are exactly
the greedy maximal independent set in priority order, which parallel rounds
find without any sequential scan: each round, the active vertices with no
lower active neighbour are pivots; they and their active neighbours retire.
Every other vertex then joins its lowest-priority adjacent pivot, which is the
pivot that claimed it in the sequential order. Rounds are logarithmic in the
vertex count with high probability (Blelloch, Fineman and Shun; Fischer and
Noever); a round limit turns a pathological input into an error rather than
a partial result.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrgraph.functions import degree_band, order_key, priority
from corrgraph.operators.graph import degrees, parts_for, simple_edges, vertices
from corrgraph.session import cut_lineage, kept_by


class RoundLimitExceeded(RuntimeError):
    """Raised when a round-based operator would need more rounds than allowed."""


@dataclass
class PivotResult:
    """Clustering ``(vertex, cluster)``, pivots ``(vertex)`` and per-round counts."""

    assignment: DataFrame
    pivots: DataFrame
    rounds: list[tuple[int, int, int, int]] = field(default_factory=list)


def _bits(n: int) -> Column:
    return F.lit((1 << n) - 1).cast("long")


def _joined_bits(near: DataFrame, at_neighbors: DataFrame, bits: Column, name: str) -> DataFrame:
    """``(vertex, name)``: ``bits`` of all neighbours found in ``at_neighbors`` (keyed by ``neighbor``), or-ed together."""
    met = near.join(at_neighbors.hint("shuffle_hash"), "neighbor").select("vertex", bits.alias(name))
    return met.where(F.col(name) != 0).groupBy("vertex").agg(F.bit_or(name).alias(name))


def seeded_orders(edges: DataFrame, seeds: Sequence[int], stratified: bool = False) -> DataFrame:
    """``(vertex, orders)``: each vertex's place in the order of every seed, by degree band first if ``stratified``."""
    prios = [priority(s, F.col("vertex")) for s in seeds]
    if not stratified:
        return vertices(edges).select("vertex", F.array(*prios).alias("orders"))
    band = degree_band(F.col("degree")).alias("band")
    return degrees(edges).select("vertex", F.array(*[F.struct(band, p.alias("priority")) for p in prios]).alias("orders"))


def pivot_starts(
    edges: DataFrame,
    seeds: Sequence[int] = (0,),
    orders: DataFrame | None = None,
    max_rounds: int = 30,
) -> PivotResult:
    """Pivot clustering for several seeds in one loop of rounds.

    Returns an assignment ``(seed, vertex, cluster)``, the pivots
    ``(seed, vertex)`` and per-round totals over all seeds. The adjacency is stored
    once, whatever the number of seeds: bit ``i`` of a number stands for ``seeds[i]``,
    and an edge tells for which seeds its neighbour comes first. It lies where its neighbour's
    state will be, so a round moves only what it finds. ``orders``
    (``vertex, orders``, one sortable value for each seed) replaces the seeded hash.
    """
    seeds = list(seeds)
    if len(seeds) > 63:
        raise ValueError("at most 63 seeds fit in one run")
    ranked = cut_lineage(orders if orders is not None else seeded_orders(edges, seeds))
    places = [
        [priority(seeds[0], F.col(end))] if orders is None and len(seeds) == 1 else [F.col(f"{end}_orders")[i] for i in range(len(seeds))]
        for end in ("src", "dst")
    ]
    first = [
        F.when(order_key(a, F.col("src")) < order_key(b, F.col("dst")), F.lit(1 << i)).otherwise(0) for i, (a, b) in enumerate(zip(*places))
    ]
    pairs = simple_edges(edges)
    if orders is not None or len(seeds) > 1:  # one seed's priorities are hashed in place, which is cheaper than moving the edges to them
        for end in ("src", "dst"):
            pairs = pairs.join(ranked.toDF(end, f"{end}_orders").hint("shuffle_hash"), end)
    compared = pairs.select("src", "dst", functools.reduce(Column.bitwiseOR, first).cast("long").alias("src_first"))
    dst_first = F.col("src_first").bitwiseXOR(_bits(len(seeds)))
    near = kept_by(
        compared.select(F.inline(F.array(
            F.struct(F.col("dst").alias("vertex"), F.col("src").alias("neighbor"), F.col("src_first").alias("earlier")),
            F.struct(F.col("src").alias("vertex"), F.col("dst").alias("neighbor"), dst_first.alias("earlier")),
        ))).where("earlier != 0"),
        "neighbor",
        parts_for(edges, 2 * edges.count()),
    )

    state = cut_lineage(ranked.select("vertex", _bits(len(seeds)).alias("active"), F.lit(0).cast("long").alias("pivot")))
    rounds: list[tuple[int, int, int, int]] = []
    count = F.coalesce(F.sum(F.bit_count("active")), F.lit(0)), F.coalesce(F.sum(F.bit_count("pivot")), F.lit(0))
    n_active, n_pivots = state.agg(*count).first()
    while n_active > 0:
        if len(rounds) == max_rounds:
            raise RoundLimitExceeded(f"pivot clustering needs more than {max_rounds} rounds")
        active = state.where("active != 0").select(F.col("vertex").alias("neighbor"), "active")
        blocked = _joined_bits(near, active, F.col("earlier").bitwiseAND(F.col("active")), "blocked")
        chosen = cut_lineage(
            state.join(blocked, "vertex", "left").selectExpr("vertex", "active", "pivot", "active & ~coalesce(blocked, 0L) as new")
        )
        new = chosen.where("new != 0").select(F.col("vertex").alias("neighbor"), "new")
        claimed = _joined_bits(near, new, F.col("new"), "claimed")
        state = cut_lineage(
            chosen.join(claimed, "vertex", "left")
            .selectExpr("vertex", "active & ~(new | coalesce(claimed, 0L)) as active", "pivot | new as pivot")
        )
        left, found = state.agg(*count).first()
        rounds.append((len(rounds) + 1, found - n_pivots, n_active - left, left))
        n_active, n_pivots = left, found

    def per_seed(rows: DataFrame, bits: str) -> DataFrame:
        """``rows`` once for each seed whose bit is set in ``bits``, with the seed's position ``i``."""
        every = F.array(*[F.lit(i) for i in range(len(seeds))])
        return rows.withColumn("i", F.explode(F.filter(every, lambda i: F.getbit(F.col(bits), i) == 1)))

    seed = F.array(*[F.lit(s) for s in seeds])[F.col("i")].cast("int").alias("seed")
    pivots = per_seed(state, "pivot").select(seed, "vertex")
    # the pivot that claims a vertex comes before it, so later pivots needn't be looked at
    at_pivots = cut_lineage(state.where("pivot != 0").join(ranked, "vertex").select(F.col("vertex").alias("neighbor"), "pivot", "orders"))
    claims = near.join(at_pivots.hint("shuffle_hash"), "neighbor").withColumn("claims", F.col("earlier").bitwiseAND(F.col("pivot")))
    members = (
        per_seed(claims, "claims")
        .groupBy(seed, "vertex")
        .agg(F.min(order_key(F.col("orders")[F.col("i")], F.col("neighbor"))).alias("best"))
        .select("seed", "vertex", F.col("best.id").alias("cluster"))
    )
    assignment = cut_lineage(members.unionByName(pivots.withColumn("cluster", F.col("vertex"))))
    near.unpersist()
    return PivotResult(assignment, pivots, rounds)


def pivot_clustering(
    edges: DataFrame,
    priorities: DataFrame | None = None,
    seed: int = 0,
    max_rounds: int = 30,
) -> PivotResult:
    """Pivot clustering of the simple version of ``edges``: ``(vertex, cluster)``.

    ``priorities`` is ``(vertex, priority)`` with any orderable priority (the
    stratified order uses a struct); by default the seeded MD5 priority.
    Vertices are all ends of ``edges``, so a vertex with only self-loops is a
    pivot of its own. Raises :class:`RoundLimitExceeded` past ``max_rounds``.
    """
    orders = None if priorities is None else priorities.select("vertex", F.array("priority").alias("orders"))
    res = pivot_starts(edges, [seed], orders, max_rounds)
    return PivotResult(res.assignment.drop("seed"), res.pivots.drop("seed"), res.rounds)


def pivot_rounds(edges: DataFrame, seed: int = 0, max_rounds: int = 30) -> DataFrame:
    """Per round: ``(round, pivots, retired, active_after)``."""
    res = pivot_clustering(edges, seed=seed, max_rounds=max_rounds)
    return edges.sparkSession.createDataFrame(
        res.rounds, "round int, pivots long, retired long, active_after long"
    )
