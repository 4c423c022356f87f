"""Jobs over uploaded edge files held as raw lines ``(file, line_no, line)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.session import checkpoint_dir, path_exists
from corrgraph.sources import edge_files as ef
from corrgraph.sources.tables import read_edge_lines


def check_edge_files(spark: SparkSession, root: str) -> DataFrame:
    """Strict verdict per uploaded file, with its first bad line and reason."""
    return ef.file_verdicts(ef.judged_lines(read_edge_lines(spark, root)))


def edge_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed line with its reason, for the file owners."""
    return ef.line_rejects(ef.judged_lines(read_edge_lines(spark, root)))


def parse_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lenient reading: every line with two valid leading numbers becomes an oriented edge."""
    return ef.lenient_edges(read_edge_lines(spark, root))


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest new files into ``<out_dir>/{edges,quarantine,verdicts}``; return all accepted edges.

    Files already holding a verdict are skipped, so a rerun on the same files
    adds no rows. Each run writes one partition ``run=<id>`` of each table,
    with an id derived from the names of the files it ingests; a rerun after a
    crash rewrites the same partitions. Verdicts are written last and mark a
    run as committed: readers take edges and quarantine only from runs that
    have verdicts.
    """
    out = out_dir.rstrip("/")
    committed = spark.read.parquet(f"{out}/verdicts") if path_exists(spark, f"{out}/verdicts") else None
    new_lines = lines if committed is None else lines.join(committed.select("file"), "file", "left_anti")
    judged = ef.judged_lines(new_lines).cache()
    run = judged.select("file").distinct().agg(F.bit_xor(F.xxhash64("file")).alias("run"))
    run_id = run.collect()[0]["run"]
    if run_id is not None:
        verdicts = ef.file_verdicts(judged)
        for name, df in (
            ("edges", ef.accepted_edges(judged, verdicts)),
            ("quarantine", ef.line_rejects(judged)),
            ("verdicts", verdicts),
        ):
            (
                df.withColumn("run", F.lit(run_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("run").parquet(f"{out}/{name}")
            )
    judged.unpersist()
    if not path_exists(spark, f"{out}/verdicts") or not path_exists(spark, f"{out}/edges"):
        return spark.createDataFrame([], "file string, line_no long, src long, dst long")
    runs = spark.read.parquet(f"{out}/verdicts").select("run").distinct()
    edges = spark.read.schema("file string, line_no long, src long, dst long, run long").parquet(f"{out}/edges")
    return edges.join(F.broadcast(runs), "run", "left_semi").select("file", "line_no", "src", "dst")


def ingest_edge_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accept only files whose every line is a valid edge; write edges, verdicts and quarantine."""
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/corrgraph-jobs/ingest_edge_files-{uuid.uuid4().hex}"
    return ingest_lines(spark, read_edge_lines(spark, root), out_dir)
