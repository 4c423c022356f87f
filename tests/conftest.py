"""Shared Spark session for the tests (local mode, small shuffles, no UI)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _session() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("corrgraph-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corrgraph-ckpt-", dir="/tmp"))
    return spark


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return _session()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="corrgraph-test-", dir="/tmp")


def edges_of(spark, text: str):
    """Edge table from 'a-b a-b ...' text (made-up graphs for the tests)."""
    rows = [tuple(int(x) for x in pair.split("-")) for pair in text.split()]
    return spark.createDataFrame(rows, "src long, dst long")


def id_priorities(edges):
    """Priority equal to the vertex id, as in the hand-worked examples."""
    from pyspark.sql import functions as F

    from corrgraph.operators.graph import vertices

    return vertices(edges).select("vertex", F.col("vertex").alias("priority"))
