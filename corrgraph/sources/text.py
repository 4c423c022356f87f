"""Text output: ``vertex,cluster`` and ``src,dst`` lines, sorted as text.

The project's clustering output is one text file of ``vertex,cluster`` lines
ordered by the line text (so ``10,3`` precedes ``2,1``). One task sorts and
writes a single file, spilling to disk as needed. For large graphs write part files instead:
they are sorted in parallel, and in the order of their names they hold the same lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corrgraph.session import cut_lineage


def clustering_lines(assignment: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, line)`` with ``line = 'vertex,cluster'`` in plain decimal."""
    return assignment.select(
        *keys, F.concat_ws(",", F.col("vertex").cast("string"), F.col("cluster").cast("string")).alias("line")
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``(line)`` sorted as text to the new folder ``path`` (one part file by default)."""
    values = lines.select(F.col("line").alias("value"))
    ordered = values.repartition(1).sortWithinPartitions("value") if single_file else values.orderBy("value")
    ordered.write.text(path)


def write_clustering(assignment: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``vertex,cluster`` lines sorted as text to ``path``."""
    write_lines(clustering_lines(assignment), path, single_file)


def write_matching(matching: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``src,dst`` lines sorted as text to ``path``."""
    lines = matching.select(F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string")).alias("line"))
    write_lines(lines, path, single_file)


def read_clustering(spark: SparkSession, path: str) -> DataFrame:
    """Read ``vertex,cluster`` lines back (extra fields ignored): ``(vertex, cluster)``."""
    from corrgraph.functions.lines import fields, number, without_cr

    parts = fields(without_cr(F.col("value")))
    return spark.read.text(path).select(
        number(parts.getItem(0)).alias("vertex"), number(parts.getItem(1)).alias("cluster")
    ).where(F.col("vertex").isNotNull() & F.col("cluster").isNotNull())


def number_blocks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``line_no``, the 1-based position within ``keys``, in place of ``block`` and ``row``.

    ``row`` counts up by one within a ``block``, and blocks follow each other in their order. The
    blocks before each one add their counts, so no key's rows ever meet in one task. ``rows`` must be
    stored: it is read twice, and both times must see the same blocks.
    """
    keys = list(keys)
    blocks = rows.groupBy(*keys, "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")
    numbered = rows.join(blocks.select(*keys, "block", shift.alias("shift")), [*keys, "block"])
    return numbered.withColumn("line_no", F.col("row") + F.col("shift")).drop("block", "row", "shift")


def numbered_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, line_no, line)``: each line's 1-based position in text order within its key."""
    order = [*keys, "line"]
    ranged = lines.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    stored = cut_lineage(ranged.withColumns({"block": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    return number_blocks(stored, keys).select(*keys, "line_no", "line")
