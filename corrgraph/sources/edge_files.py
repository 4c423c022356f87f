"""Uploaded edge files: strict and lenient reading, verdicts and quarantine.

Input is a table of raw lines ``(file, line_no, line)``, as
:func:`read_text_lines` produces from a folder of text files. The clustering
jobs need every line of a file to be a valid edge (strict); the verifiers read
any line that starts with two valid numbers (lenient).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.functions.lines import fields, is_number, line_reason, number, without_cr
from corrgraph.session import cut_lineage
from corrgraph.sources.text import number_blocks


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``(file, line_no, line)``.

    Large files are read in blocks by many tasks, and the lines stored in the checkpoint
    folder to be numbered. Line feeds end lines; a carriage return before a line feed stays in the
    line and is judged later.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    return number_blocks(cut_lineage(lines), ["file"]).select("file", "line_no", "line")


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line with its strict verdict: ``(file, line_no, line, reason)``; null reason is good."""
    return lines.select("file", "line_no", "line", line_reason(F.col("line")).alias("reason"))


def strict_edges(judged: DataFrame) -> DataFrame:
    """Oriented edges of the good lines: ``(file, line_no, src, dst)``."""
    parts = fields(without_cr(F.col("line")))
    good = judged.where(F.col("reason").isNull()).select(
        "file", "line_no", number(parts.getItem(0)).alias("a"), number(parts.getItem(1)).alias("b")
    )
    return good.select("file", "line_no", F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))


def file_verdicts(judged: DataFrame) -> DataFrame:
    """One row per file: ``(file, n_lines, n_good, accepted, first_bad_line, first_bad_reason)``."""
    bad = F.col("reason").isNotNull()
    first_bad = F.min(F.when(bad, F.struct(F.col("line_no").alias("n"), F.col("reason").alias("r"))))
    return judged.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~bad).alias("n_good"),
        first_bad.alias("first_bad"),
    ).select(
        "file",
        "n_lines",
        "n_good",
        (F.col("n_good") == F.col("n_lines")).alias("accepted"),
        F.col("first_bad.n").alias("first_bad_line"),
        F.col("first_bad.r").alias("first_bad_reason"),
    )


def accepted_edges(judged: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Edges of files whose every line is good: ``(file, line_no, src, dst)``."""
    if verdicts is None:
        verdicts = file_verdicts(judged)
    ok = verdicts.where("accepted").select("file")
    return strict_edges(judged.join(ok, "file", "left_semi"))


def line_rejects(judged: DataFrame) -> DataFrame:
    """The quarantine list: ``(file, line_no, reason, line)`` for every bad line."""
    return judged.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "line")


def lenient_edges(lines: DataFrame) -> DataFrame:
    """Verifier reading: lines whose first two fields are numbers, extra fields ignored.

    Returns ``(file, line_no, src, dst)``; files are never rejected as a whole.
    """
    parts = fields(without_cr(F.col("line")))
    f0, f1 = parts.getItem(0), parts.getItem(1)
    ok = (F.size(parts) >= 2) & is_number(f0) & is_number(f1)
    picked = lines.where(ok).select("file", "line_no", number(f0).alias("a"), number(f1).alias("b"))
    return picked.select("file", "line_no", F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
