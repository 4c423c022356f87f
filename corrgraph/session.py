"""Session helpers: lineage cutting through the cluster's checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    This is the SparkContext's checkpoint directory or the ``spark.checkpoint.dir``
    setting. Where neither is set, a folder in the session's warehouse, which
    every executor can reach as well, is registered with the context.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        own = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or own)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a plan reading it.

    Loops (refinement sweeps, pivot and matching rounds) reuse their state
    several times per round; without a cut the plan grows with every round.
    Reliable checkpoints survive the loss of the executors that wrote them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def placed_by(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`cut_lineage`, with rows placed by ``column``, so that joins on it needn't move them again.

    Adaptive plans don't tell how their rows are placed, so this one step runs without.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut_lineage(df.repartition(int(conf.get("spark.sql.shuffle.partitions")), column))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def kept_by(df: DataFrame, column: str, parts: int) -> DataFrame:
    """``df`` kept on the executors' disks in ``parts`` parts, placed and sorted by ``column``; call ``unpersist`` on it when done.

    Joins and groups on the column find their rows in place, however often they read them. It is made when first read.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans don't tell how their rows are placed
    try:
        return df.repartition(parts, column).sortWithinPartitions(column).persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a fresh Parquet table in the checkpoint folder and return it read back.

    A checkpoint hands on what the optimiser had inferred about its columns, and in loops that rename and join
    them again and again this grows out of hand. A table starts clean. The folder goes when the session ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop FileSystem of the session."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
