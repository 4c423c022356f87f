"""Checks of solutions uploaded as text: clusterings (``vertex,cluster``) and matchings (``u,v``).

An upload may have several files, which hold one solution together. Lines are read
leniently: what follows the first two fields is ignored. An upload with any
other line is refused, its bad lines are listed, and the other uploads are judged all the same.

Run as a job, with one folder of text files for each upload::

    python -m corrgraph.plans.solution_files clustering EDGES_PARQUET UPLOADS_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.functions.lines import fields, is_number, number, without_cr
from corrgraph.operators import verify as vf
from corrgraph.operators.graph import canonical_edges
from corrgraph.sources.edge_files import read_text_lines
from corrgraph.sources.tables import EDGE_SCHEMA, read_edges, read_table

UPLOAD = ["upload_id"]


def _pairs(lines: DataFrame) -> DataFrame:
    """``lines`` with their two numbers ``a`` and ``b``, and whether the line is ``bad``."""
    parts = fields(without_cr(F.col("line")))
    first, second = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    return lines.withColumns({"a": number(first), "b": number(second), "bad": ~(is_number(first) & is_number(second))})


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that can't be read: ``(upload_id, file, line_no, line)``."""
    return _pairs(lines).where("bad").select("upload_id", "file", "line_no", "line")


def _verify(lines: DataFrame, edges: DataFrame, check, names: list[str]) -> DataFrame:
    pairs = _pairs(lines)
    counts = pairs.groupBy(*UPLOAD).agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("bad").alias("n_bad_lines"))
    readable = counts.where("n_bad_lines = 0").select(*UPLOAD)
    solutions = pairs.join(readable, UPLOAD, "left_semi").select(*UPLOAD, F.col("a").alias(names[0]), F.col("b").alias(names[1]))
    verdicts = check(canonical_edges(edges), solutions, UPLOAD, readable)
    failure = F.when(F.col("n_bad_lines") > 0, F.lit("bad_line")).otherwise(F.col("failure"))
    results = [c for c in verdicts.columns if c not in ("upload_id", "valid", "failure")]
    return counts.join(verdicts, UPLOAD, "left").select(
        *UPLOAD, failure.isNull().alias("valid"), failure.alias("failure"), "n_lines", "n_bad_lines", *results
    )


def verify_clusterings(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Verdict, clusters and disagreements of each upload in ``lines`` ``(upload_id, file, line_no, line)``."""
    return _verify(lines, edges, vf.verify_clustering, ["vertex", "cluster"])


def verify_matchings(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Verdict and size of each upload in ``lines`` ``(upload_id, file, line_no, line)``."""
    return _verify(lines, edges, vf.verify_matching, ["src", "dst"])


def verify_clustering_files(spark: SparkSession, root: str) -> DataFrame:
    """Check every clustering of the record graph that was uploaded as text."""
    return verify_clusterings(read_table(spark, root, "clustering_lines"), read_edges(spark, root, "match_edges"))


def verify_matching_files(spark: SparkSession, root: str) -> DataFrame:
    """Check every matching of the record graph that was uploaded as text."""
    return verify_matchings(read_table(spark, root, "matching_lines"), read_edges(spark, root, "match_edges"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Check clusterings or matchings uploaded as text files")
    parser.add_argument("kind", choices=["clustering", "matching"])
    parser.add_argument("edges", help="Parquet edge table with columns src, dst")
    parser.add_argument("uploads", help="folder with a folder of text files for each upload")
    parser.add_argument("out", help="new folder for the tables verdicts and bad_lines")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corrgraph-verify").getOrCreate()
    lines = read_text_lines(spark, f"{args.uploads.rstrip('/')}/*").withColumn(
        "upload_id", F.regexp_extract("file", "([^/]+)/[^/]+$", 1)
    )
    edges = spark.read.schema(EDGE_SCHEMA).parquet(args.edges)
    verify = verify_clusterings if args.kind == "clustering" else verify_matchings
    bad_lines(lines).write.parquet(f"{args.out}/bad_lines")
    verify(lines, edges).write.parquet(f"{args.out}/verdicts")


if __name__ == "__main__":
    main()
