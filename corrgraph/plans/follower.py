"""Jobs over the follower graph ``social_edges`` (and, for per-table reports, ``match_edges``).

Every function takes a session and a table-set folder and returns a
DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.operators import graph as g
from corrgraph.operators import seeding, sketches
from corrgraph.operators.pivot import pivot_clustering as _pivot
from corrgraph.operators.pivot import pivot_rounds as _pivot_rounds
from corrgraph.operators.pivot import pivot_starts
from corrgraph.operators.sampling import estimate_seeds
from corrgraph.plans.strategy import choose_strategy as _choose
from corrgraph.session import cut_lineage
from corrgraph.sources.tables import read_edges

FOLLOWERS = "social_edges"
RECORDS = "match_edges"
EDGE_TABLES = (FOLLOWERS, RECORDS)


def followers(spark: SparkSession, root: str) -> DataFrame:
    return read_edges(spark, root, FOLLOWERS)


def _per_table(spark: SparkSession, root: str, build) -> DataFrame:
    parts = [build(read_edges(spark, root, name)).select(F.lit(name).alias("graph"), "*") for name in EDGE_TABLES]
    return parts[0].unionByName(parts[1])


def canonical_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every follower edge oriented smaller id first, repeats and self-loops kept."""
    return g.canonical_edges(followers(spark, root))


def simple_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each undirected follower pair once, self-loops removed."""
    return g.simple_edges(followers(spark, root))


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every id that is an end of some follower edge."""
    return g.vertices(followers(spark, root))


def vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Degree of every follower vertex (row ends; a self-loop counts 2)."""
    return g.degrees(followers(spark, root))


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    """Vertex count, edge rows and largest degree of each edge table."""
    return _per_table(spark, root, g.graph_stats)


def edge_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, reversed repeats and self-loops of each edge table."""
    return _per_table(spark, root, g.edge_quality)


def repeated_edges(spark: SparkSession, root: str) -> DataFrame:
    """Follower pairs occurring more than once, orientation ignored."""
    return g.repeated_edges(followers(spark, root))


def degree_bands(spark: SparkSession, root: str) -> DataFrame:
    """Follower degree distribution in power-of-two bands."""
    return g.degree_bands(followers(spark, root))


def top_hubs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-degree follower vertices."""
    return g.top_hubs(followers(spark, root), k)


def hub_vertices(spark: SparkSession, root: str, max_degree: int = 50_000) -> DataFrame:
    """Follower vertices above the hub job's degree limit."""
    return g.hub_vertices(followers(spark, root), max_degree)


def approx_vertex_count(spark: SparkSession, root: str) -> DataFrame:
    """HLL estimate of the vertex count of each edge table."""
    return _per_table(spark, root, sketches.approx_vertex_count)


def approx_degree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """KLL degree percentiles (50, 90, 99, 99.9) of the follower graph."""
    return sketches.approx_degree_quantiles(followers(spark, root))


def approx_heavy_hubs(spark: SparkSession, root: str, fraction: float = 0.001) -> DataFrame:
    """Follower vertices holding at least 0.1 % of all edge ends, by one-pass summaries."""
    return sketches.heavy_hubs(followers(spark, root), fraction)


def vertex_priorities(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Seeded MD5 priority of every follower vertex."""
    return seeding.vertex_priorities(followers(spark, root), seed)


def min_neighbor_clustering(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """One-hop start: each vertex takes the lowest-priority id of its closed neighbourhood."""
    return seeding.min_neighbor_clustering(followers(spark, root), seed=seed)


def score_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Clusters and cost of the one-hop start for seeds 0 to 9."""
    return seeding.score_seeds(followers(spark, root))


def tune_seeds_on_sample(spark: SparkSession, root: str) -> DataFrame:
    """The one-hop starts' costs for seeds 0 to 9, estimated from a tenth of the vertices, and the seed to take."""
    return estimate_seeds(followers(spark, root))


def best_of_seeds(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest one-hop start among seeds 0 to 9, with its seed."""
    return seeding.best_of_seeds(followers(spark, root))


def pivot_clustering(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """True pivot clustering of the simple follower graph."""
    return _pivot(followers(spark, root), seed=seed).assignment


def pivot_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Clusters and cost of the true pivot start for seeds 0 to 9."""
    edges = followers(spark, root)
    seeds = range(10)
    starts = cut_lineage(seeding.side_by_side(pivot_starts(edges, seeds).assignment, seeds))
    costs = seeding.score_starts(g.canonical_edges(edges), starts, seeds).where("n_clusters > 0")
    return costs.select("seed", "n_clusters", "disagreements")


def pivot_rounds(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Pivots found, vertices retired and vertices left per parallel round."""
    return _pivot_rounds(followers(spark, root), seed=seed)


def stratified_priorities(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Degree band and priority of every follower vertex."""
    return seeding.stratified_priorities(followers(spark, root), seed)


def stratified_pivot_clustering(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Pivot clustering in (band, priority, id) order: hubs become pivots last."""
    edges = followers(spark, root)
    order = seeding.stratified_order(seeding.stratified_priorities(edges, seed))
    return _pivot(edges, priorities=order).assignment


def choose_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Clustering strategy per edge table from its size and skew."""
    return _per_table(spark, root, _choose)
