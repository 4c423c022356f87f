"""A Merkle tree over a table: one root digest stands for all rows, and each row has a proof.

Every row is a leaf. The leaves of a group, in order, are hashed in pairs, then the pairs'
hashes, until one is left, the group's own root; the groups' roots are joined in the same way.
Whoever has a row, its path and the root can tell whether the row was changed.

The tree grows by windows. Nodes lie in blocks of ``2**LEVELS`` neighbours, so that a group
of any size is shared among tasks. In a block, ``lead`` and ``lag`` by a fixed offset fetch
each node's sibling on every level, and the row of a pair's first child hashes the parent.
On the way back down the same offsets hand each child its parent's path. What is left
of a block is one node of the next, far smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corrgraph.llm.storage import saved
from corrgraph.sources.text import number_blocks

LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``pos``, the place from 0 within ``tree`` in the given order, and ``n``, the number of nodes there."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = saved(ranged.withColumns({"block": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    sizes = saved(stored.groupBy("tree").agg(F.count("*").alias("n")))
    return number_blocks(stored, ["tree"]).withColumn("pos", F.col("line_no") - 1).drop("line_no").join(sizes, "tree")


def _within_blocks(nodes: DataFrame) -> DataFrame:
    """Adds ``top``, the block's highest node, on the block's first row, and each node's ``path`` up to it."""
    block = Window.partitionBy("tree", "block").orderBy("pos")  # a stored column, so that all windows share one sort
    rows = nodes.withColumns({"block": F.shiftright("pos", LEVELS), "h0": F.col("node")})
    pos, n = F.col("pos"), F.col("n")
    for k in range(LEVELS):
        step = 1 << k
        open_, first = n > step, pos % (2 * step) == 0
        right, left = F.lead(f"h{k}", step).over(block), F.lag(f"h{k}", step).over(block)
        rows = rows.withColumn(
            f"s{k}",
            F.when(open_ & first, F.coalesce(F.concat(F.lit(",R"), right), F.lit(",A")))
            .when(open_ & (pos % step == 0), F.concat(F.lit(",L"), left)),
        )
        sibling = F.substring(f"s{k}", 3, 64)
        rows = rows.withColumn(
            f"h{k + 1}", F.when(open_ & first, F.sha2(F.concat(f"h{k}", sibling), 256)).when(first, F.col(f"h{k}"))
        )
    rows = rows.withColumn("path", F.lit(""))
    for k in reversed(range(LEVELS)):
        step = 1 << k
        above = F.when(pos % (2 * step) == 0, F.col("path")).when(pos % step == 0, F.lag("path", step).over(block))
        rows = rows.withColumn("path", F.concat(F.coalesce(f"s{k}", F.lit("")), above))
    return rows.select(*nodes.columns, "block", F.col(f"h{LEVELS}").alias("top"), "path")


def _trees(nodes: DataFrame) -> DataFrame:
    """``nodes`` ``(tree, pos, n, node, ...)`` with the ``root`` of each tree and each node's ``path`` to it."""
    rows = saved(_within_blocks(nodes))
    size = 1 << LEVELS
    tops = rows.where(F.col("pos") % size == 0).select(
        "tree", F.col("block").alias("pos"), F.ceil(F.col("n") / size).cast("long").alias("n"), F.col("top").alias("node")
    )
    if not tops.where("n > 1").isEmpty():
        tops = _trees(tops)
    else:
        tops = tops.withColumns({"root": F.col("node"), "path": F.lit("")})
    above = tops.select("tree", F.col("pos").alias("block"), "root", F.col("path").alias("above"))
    joined = rows.drop("top").join(above, ["tree", "block"])
    return joined.select(*nodes.columns, "root", F.concat("path", "above").alias("path"))


def manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", order: str = "doc_id", keep: dict[str, Column] | None = None
) -> DataFrame:
    """``(order, *keep, leaf, subroot, root, path)``, one row for each row of ``docs``.

    A leaf covers the columns ``fields``. Each value of ``group`` has a tree of its own, whose root is ``subroot``; null
    is a value too and comes first. Leaves stand in the order of ``order``, nulls first, and rows that repeat a value by their
    hashes, so that equal tables have equal roots. ``keep`` adds further columns by name. ``path`` lists, from the
    leaf to ``root``, the sibling's hash after ``L`` or ``R``, its side, or ``A`` for a node alone. An empty table gives no rows.
    """
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    more = [c.alias(f"keep_{name}") for name, c in keep.items()]
    leaves = saved(docs.select(tree.alias("tree"), F.col(order).alias("key"), leaf(*[F.col(f) for f in fields]).alias("node"), *more))
    found = saved(_trees(_numbered(leaves, ["key", "node"])))
    subroots = found.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"))
    top = _trees(_numbered(subroots, ["key"])).select(F.col("key").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("above"))
    steps = F.concat("path", "above")
    path = F.when(steps == "", F.array().cast("array<string>")).otherwise(F.split(F.substring(steps, 2, 2**31 - 1), ","))
    return found.join(top, "tree").select(
        F.col("key").alias(order), *[F.col(f"keep_{name}").alias(name) for name in keep], F.col("node").alias("leaf"),
        F.col("root").alias("subroot"), F.col("whole").alias("root"), path.alias("path"),
    )


def siblings(path: Column) -> Column:
    """The hashes on a path, one after the other."""
    return F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), "")


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to along ``path``; any change of the leaf gives another one."""

    def up(below: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("L"), F.concat(other, below)).otherwise(F.concat(below, other)), 256)

    return F.aggregate(path, node, up)
