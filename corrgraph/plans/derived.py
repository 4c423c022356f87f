"""Graphs derived from the shared order tables.

* ``similar_parts``: parts of the same brand and type whose sizes differ by
  at most 10 are linked; a graph with real cluster structure.
* ``trade``: customers (even ids) linked to suppliers (odd ids) through large
  order lines; bipartite, with suppliers as hubs.
* ``raw_lineitem``: every line item as an edge ``(partkey, suppkey)``; the id
  ranges overlap, so it is full of repeats and self-loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.operators.twins import TwinGraph

SIZE_BAND = 10


def similar_parts_graph(part: DataFrame, band: int = SIZE_BAND) -> DataFrame:
    """``(src, dst)`` with ``src < dst``: same brand, same type, sizes within ``band``.

    Each part is offered to its own size and to every larger one within ``band``, so the equi-join on
    ``(brand, type, size)`` meets only pairs that belong to the result, each once, and parts of one size in both orders.
    """
    look = ["p_brand", "p_type", "size"]
    clean = part.select("p_partkey", "p_brand", "p_type", F.col("p_size").cast("long").alias("size")).dropna()
    near = F.posexplode(F.sequence("size", F.col("size") + band)).alias("apart", "size")
    left = clean.select(F.col("p_partkey").cast("long").alias("a"), "p_brand", "p_type", near)
    right = clean.select(F.col("p_partkey").cast("long").alias("b"), *look)
    pairs = left.hint("merge").join(right, look).where("a < b or (apart > 0 and a > b)")
    return pairs.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))


def similar_parts_twins(part: DataFrame, band: int = SIZE_BAND) -> TwinGraph:
    """:func:`similar_parts_graph` in short form: parts of equal brand, type and size are twins.

    A class links to at most ``2 * band`` others, so the edges grow with the number of classes, not with its square.
    A part key on several rows is a twin of those on the same rows.
    """
    look = ["p_brand", "p_type", "p_size"]
    listed = part.select("p_partkey", *look).dropna().groupBy("p_partkey", *look).agg(F.count("*").alias("times"))
    kinds = listed.groupBy(F.col("p_partkey").cast("long").alias("vertex")).agg(F.sort_array(F.collect_list(F.struct(*look, "times"))).alias("kind"))
    classes = kinds.groupBy("kind").agg(F.min("vertex").alias("twin"), F.count("*").alias("members"))
    twins = kinds.join(classes, "kind").select("vertex", "twin")
    rows = classes.select("twin", "members", F.inline("kind"))
    near = F.explode(F.sequence(F.col("p_size").cast("long") - band, F.col("p_size").cast("long") + band)).alias("p_size")
    a = rows.select(F.col("twin").alias("src"), F.col("members").alias("a"), F.col("times").alias("s"), "p_brand", "p_type", near)
    b = rows.withColumnsRenamed({"twin": "dst", "members": "b", "times": "t"})
    linked = a.join(b, look).where("src <= dst").groupBy("src", "dst", "a", "b").agg(F.sum(F.col("s") * F.col("t")).alias("each"))
    pairs = F.when(F.col("src") == F.col("dst"), F.expr("a * (a - 1) div 2")).otherwise(F.col("a") * F.col("b"))
    return TwinGraph(linked.select("src", "dst", (F.col("each") * pairs).alias("rows")).where("rows > 0"), twins)


def trade_graph(orders: DataFrame, lineitem: DataFrame, min_quantity: float = 48) -> DataFrame:
    """Distinct links ``2*custkey`` – ``2*suppkey + 1`` of lines with quantity at least ``min_quantity``."""
    lines = lineitem.where(
        (F.col("l_quantity") >= min_quantity) & F.col("l_suppkey").isNotNull() & F.col("l_orderkey").isNotNull()
    ).select("l_orderkey", "l_suppkey")
    buyers = orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    links = lines.join(buyers, lines.l_orderkey == buyers.o_orderkey).select(
        (2 * F.col("o_custkey")).cast("long").alias("c"), (2 * F.col("l_suppkey") + 1).cast("long").alias("s")
    )
    return links.select(F.least("c", "s").alias("src"), F.greatest("c", "s").alias("dst")).distinct()


def raw_lineitem_graph(lineitem: DataFrame) -> DataFrame:
    """One edge per line item ``(least(partkey, suppkey), greatest(...))``, repeats and loops kept."""
    lines = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
    return lines.select(
        F.least("l_partkey", "l_suppkey").cast("long").alias("src"),
        F.greatest("l_partkey", "l_suppkey").cast("long").alias("dst"),
    )
