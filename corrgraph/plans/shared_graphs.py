"""Jobs over graphs derived from the shared part, order and line-item tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.operators.matching import greedy_matching
from corrgraph.operators.pivot import pivot_clustering
from corrgraph.operators.scoring import disagreements
from corrgraph.operators.seeding import min_neighbor_clustering
from corrgraph.operators.twins import TwinGraph
from corrgraph.plans import derived
from corrgraph.sources.tables import read_table


def similar_parts_graph(spark: SparkSession, root: str) -> DataFrame:
    """Parts of equal brand and type with sizes within 10, linked."""
    part = read_table(spark, root, "part").select("p_partkey", "p_brand", "p_type", "p_size")
    return derived.similar_parts_graph(part)


def similar_parts_twins(spark: SparkSession, root: str) -> TwinGraph:
    """The similar-parts graph in short form, its edges counted between classes of equal parts."""
    return derived.similar_parts_twins(read_table(spark, root, "part"))


def trade_graph(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked to suppliers through order lines of quantity 48 or more."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    lineitem = read_table(spark, root, "lineitem").select("l_orderkey", "l_suppkey", "l_quantity")
    return derived.trade_graph(orders, lineitem)


def raw_lineitem_graph(spark: SparkSession, root: str) -> DataFrame:
    """Every line item as an edge (part key, supplier key), repeats and self-loops kept."""
    lineitem = read_table(spark, root, "lineitem").select("l_partkey", "l_suppkey")
    return derived.raw_lineitem_graph(lineitem)


def _quality(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    n = assignment.agg(F.count_distinct("cluster").alias("n_clusters"))
    cost = disagreements(edges, assignment).select("disagreements")
    return n.crossJoin(cost)


def cluster_similar_parts(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """One seeded one-hop start on the similar-parts graph: its clusters and cost."""
    graph = similar_parts_twins(spark, root)
    order = graph.first_members([seed]).withColumnRenamed("k0", "priority")
    return _quality(graph.edges, graph.with_members(min_neighbor_clustering(graph.edges, order)))


def pivot_similar_parts(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """True pivot clustering of the similar-parts graph: its clusters and cost."""
    graph = similar_parts_twins(spark, root)
    order = graph.first_members([seed]).withColumnRenamed("k0", "priority")
    return _quality(graph.edges, graph.with_members(pivot_clustering(graph.edges, order).assignment))


def trade_matching(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Greedy maximal matching of customers to suppliers."""
    return greedy_matching(trade_graph(spark, root), seed=seed)
