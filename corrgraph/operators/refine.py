"""Local-move refinement of clusterings.

A sweep lets every vertex propose a move to an adjacent cluster, all from one
frozen snapshot, applies all proposals at once, and keeps the result only if
the cost strictly drops. For a vertex in cluster ``C`` considering ``T``,
``p_X`` is its edge count into ``X`` and ``s_X`` the size of ``X`` (``s_C``
counts the vertex itself). Rules:

``standard``  candidates ``T != C``; ``delta = 2 p_C - 2 p_T + s_T - s_C``,
              one less than the true change of a lone move.
``exact``     the same candidates; ``delta`` plus one, the true change.
``hub``       candidates include ``C``; ``score = 2 p_T - s_T - s_C + p_C``;
              when ``C`` wins the vertex stays.

The lowest value wins (ties to the smaller label) if it is below zero.
Because ``2 p_C - s_C`` (or ``p_C - s_C``) is constant per vertex, the
arg-min is one struct minimum of ``s_T - 2 p_T`` (or ``2 p_T - s_T``) per
vertex: no window and no per-vertex list, so a hub's links stay spread out
until partial aggregation folds them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.graph import both_ways, degrees, how_many, parts_for, placed_ends
from corrgraph.operators.scoring import disagreements, label_edges, with_sizes
from corrgraph.session import cut_lineage

RULES = ("standard", "exact", "hub")


def _sized_links(ends: DataFrame, assignment: DataFrame, keys: Sequence[str], frozen: DataFrame | None, parts: int | None) -> DataFrame:
    """Links with both clusters' sizes: ``(*keys, vertex, own, own_size, target, target_size, links)``.

    Each vertex tells its neighbours its cluster over the ``ends`` (see :func:`~corrgraph.operators.graph.both_ways`), and what it hears
    meets in one place, so all later steps on a vertex find their rows there. ``frozen`` vertices (``vertex``) hear nothing; they still
    count as neighbours. Where a vertex stands for several ``members``, its links are those of one of them.
    """
    keys = list(keys)
    at = [*keys, "vertex"]
    sized = with_sizes(assignment, keys)
    several = "members" in sized.columns
    counted = [c for c in ends.columns if c == "rows"]
    told = sized.select(*keys, F.col("vertex").alias("src"), F.col("cluster").alias("target"), F.col("size").alias("target_size"))
    heard = ends.join(told, "src").select(*keys, F.col("dst").alias("vertex"), "target", "target_size", *counted)
    heard = heard.repartition(*at) if parts is None else heard.repartition(parts, *at)
    movable = sized
    if frozen is not None:
        movable = sized.join(frozen.select("vertex").distinct().withColumn("still", F.lit(True)), "vertex", "left").where("still is null")
    own = movable.select(*at, F.col("cluster").alias("own"), F.col("size").alias("own_size"), *(["members"] if several else []))
    links = how_many(heard, "rows")
    return heard.join(own, at).groupBy(*at, "own", "own_size", "target", "target_size").agg(
        ((links / F.max("members")).cast("long") if several else links).alias("links")
    )


def cluster_links(edges: DataFrame, assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edge ends from each vertex into each cluster it touches: ``(*keys, vertex, target, links)``.

    A self-loop counts 2 toward the vertex's own cluster; per vertex, links
    sum to its degree.
    """
    keys = list(keys)
    le = label_edges(edges, assignment, keys)
    ends = le.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("src").alias("vertex"), F.col("dst_cluster").alias("target")),
                F.struct(F.col("dst").alias("vertex"), F.col("src_cluster").alias("target")),
            )
        ),
    )
    return ends.groupBy(*keys, "vertex", "target").agg(F.count(F.lit(1)).alias("links"))


def propose_moves(
    edges: DataFrame,
    assignment: DataFrame,
    rule: str = "standard",
    keys: Sequence[str] = (),
    max_degree: int | None = None,
    frozen: DataFrame | None = None,
    ends: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """One sweep's proposals: ``(*keys, vertex, target, delta)``.

    ``max_degree`` vetoes vertices whose degree is strictly above it;
    ``frozen`` (``vertex``) is a precomputed veto list. Vetoed vertices never
    propose but still count in sizes and in their neighbours' links. ``ends`` are the edges from
    :func:`~corrgraph.operators.graph.placed_ends` where they are at hand, and ``parts`` says how finely to divide the work.
    """
    if rule not in RULES:
        raise ValueError(f"unknown move rule {rule!r}; expected one of {RULES}")
    keys = list(keys)
    if frozen is None and max_degree is not None:
        frozen = degrees(edges).where(F.col("degree") > F.lit(max_degree)).select("vertex")
    links = _sized_links(both_ways(edges) if ends is None else ends, assignment, keys, frozen, parts)
    own = F.col("target") == F.col("own")
    p_own = F.coalesce(F.sum(F.when(own, F.col("links"))), F.lit(0))
    if rule == "hub":
        part = 2 * F.col("links") - F.col("target_size")
        best = F.min(F.struct(part.alias("part"), F.col("target").alias("target")))
        const = p_own - F.col("own_size")
    else:
        part = F.col("target_size") - 2 * F.col("links")
        best = F.min(F.when(~own, F.struct(part.alias("part"), F.col("target").alias("target"))))
        const = 2 * p_own - F.col("own_size") + (1 if rule == "exact" else 0)
    per_vertex = links.groupBy(*keys, "vertex", "own", "own_size").agg(
        const.alias("const"), best.alias("best")
    )
    delta = (F.col("const") + F.col("best.part")).alias("delta")
    moves = per_vertex.where(F.col("best").isNotNull()).select(
        *keys, "vertex", "own", F.col("best.target").alias("target"), delta
    )
    return moves.where((F.col("delta") < 0) & (F.col("target") != F.col("own"))).select(
        *keys, "vertex", "target", "delta"
    )


def _assignment_columns(assignment: DataFrame, keys: Sequence[str]) -> list[str]:
    return [*keys, "vertex", "cluster", *[c for c in assignment.columns if c == "members"]]


def apply_moves(assignment: DataFrame, moves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """All proposals at once; other vertices keep their label: ``(*keys, vertex, cluster)``."""
    keys = list(keys)
    m = moves.select(*keys, "vertex", "target")
    return assignment.join(m, [*keys, "vertex"], "left").withColumn("cluster", F.coalesce("target", "cluster")).select(
        _assignment_columns(assignment, keys)
    )


@dataclass
class RefineResult:
    """Final clustering and the log: one ``(key values, sweep, cost, accepted)`` per attempt."""

    assignment: DataFrame
    trace: list[tuple] = field(default_factory=list)


def _costs(edges: DataFrame, assignment: DataFrame, keys: Sequence[str], groups: DataFrame | None) -> dict:
    rows = disagreements(edges, assignment, keys, groups=groups).collect()
    return {tuple(r[k] for k in keys): r["disagreements"] for r in rows}


def refine(
    edges: DataFrame,
    assignment: DataFrame,
    rule: str = "standard",
    max_sweeps: int = 3,
    keys: Sequence[str] = (),
    max_degree: int | None = None,
    frozen: DataFrame | None = None,
    groups: DataFrame | None = None,
    start_cost: dict | None = None,
    on_sweep=None,
    persist=None,
    ends: DataFrame | None = None,
) -> RefineResult:
    """Up to ``max_sweeps`` simultaneous sweeps per key, each kept only if it strictly lowers the cost.

    The first rejected sweep is discarded and ends that key's run, so the
    result is the last state of the strictly improving prefix. Per sweep the
    state is checkpointed and one cost per key is collected; nothing else
    reaches the driver. ``on_sweep(sweep, trace)`` is called after every
    attempted sweep so that a job can save its progress.
    ``persist(df, name)`` materialises a state and returns a plan reading it
    (by default a checkpoint); a job passes its own durable writer so that the
    saved state doubles as the lineage cut. The edges are placed once for all sweeps, unless the caller
    has them in ``ends`` (see :func:`~corrgraph.operators.graph.placed_ends`).
    """
    keys = list(keys)
    if groups is None and keys:
        groups = assignment.select(*keys).distinct()
    if frozen is None and max_degree is not None:
        frozen = degrees(edges).where(F.col("degree") > F.lit(max_degree)).select("vertex")
    if persist is None:
        def persist(df: DataFrame, name: str) -> DataFrame:
            return cut_lineage(df)

    current = assignment.select(_assignment_columns(assignment, keys))
    placed = placed_ends(edges) if ends is None else ends
    given = placed.where("given").drop("given")
    n_ends = 2 * edges.count()
    if start_cost is None:
        current = persist(current, "start")
    cost = dict(start_cost) if start_cost is not None else _costs(given, current, keys, groups)
    trace = [(*k, 0, c, True) for k, c in sorted(cost.items())]
    active = set(cost)
    for sweep in range(1, max_sweeps + 1):
        if not active:
            break
        moving = current if not keys or active == set(cost) else current.join(
            _key_frame(current.sparkSession, keys, active, groups), keys, "left_semi"
        )
        moves = propose_moves(edges, moving, rule, keys, frozen=frozen, ends=placed, parts=parts_for(edges, n_ends * len(active)))
        candidate = persist(apply_moves(moving, moves, keys), f"sweep_{sweep}")
        cand_cost = _costs(given, candidate, keys, _key_frame(current.sparkSession, keys, active, groups) if keys else None)
        kept = {k for k in active if cand_cost.get(k, 0) < cost[k]}
        for k in sorted(active):
            trace.append((*k, sweep, cand_cost.get(k, 0), k in kept))
        if kept:
            if not keys:
                current = candidate
            else:
                kept_frame = _key_frame(current.sparkSession, keys, kept, groups)
                current = persist(
                    current.join(kept_frame, keys, "left_anti").unionByName(
                        candidate.join(kept_frame, keys, "left_semi")
                    ),
                    f"merged_{sweep}",
                )
            for k in kept:
                cost[k] = cand_cost.get(k, 0)
        if on_sweep is not None:
            on_sweep(sweep, trace)
        active = kept
    if ends is None:
        placed.unpersist()
    return RefineResult(current, trace)


def _key_frame(spark, keys: Sequence[str], values: set, groups: DataFrame | None) -> DataFrame:
    """A small frame of key values (bounded by the number of clusterings refined)."""
    schema = groups.select(*keys).schema if groups is not None else None
    return F.broadcast(spark.createDataFrame(sorted(values), schema=schema))
