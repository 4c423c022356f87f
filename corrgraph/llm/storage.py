"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from corrgraph.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a fresh Parquet table in the checkpoint folder and return it read back.

    The copy cuts the lineage and survives the loss of executors. Spark's file
    system removes the folder, which only this call writes, when the session ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
