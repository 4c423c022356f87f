"""Jobs over the edge arrival stream ``edge_arrivals``.

The streaming jobs read the table's files as a stream, run to the end of the
available input and return the table they maintain; in production the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corrgraph.session import checkpoint_dir
from corrgraph.sources.tables import read_arrivals, table_path
from corrgraph.streaming import arrivals as st


def _folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/corrgraph-jobs/{name}-{uuid.uuid4().hex}"


def arrival_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, with copy count and delivery span."""
    return st.redeliveries(read_arrivals(spark, root))


def late_arrivals(spark: SparkSession, root: str, allowed_seconds: int = st.HOUR) -> DataFrame:
    """First deliveries more than an hour after their event time."""
    return st.late_arrivals(read_arrivals(spark, root), allowed_seconds)


def merge_edge_arrivals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Idempotent upsert of all arrivals into an edge table keyed by event."""
    target = target or _folder(spark, "merge_edge_arrivals")
    return st.merge_arrivals(spark, read_arrivals(spark, root), target)


def _ingest(spark: SparkSession, root: str, out_dir: str) -> None:
    # the pattern finds the table as one file and as a folder of files
    st.ingest_stream(spark, f"{table_path(root, 'edge_arrivals')}*", out_dir).awaitTermination()


def ingest_edge_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream arrivals into a clean edge table: first delivery only, null ends quarantined."""
    out_dir = out_dir or _folder(spark, "ingest_edge_stream")
    _ingest(spark, root, out_dir)
    return st.read_ingested(spark, out_dir)


def stream_degrees(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running degree of every vertex over the counted events."""
    out_dir = out_dir or _folder(spark, "stream_degrees")
    _ingest(spark, root, out_dir)
    return st.read_degrees(spark, out_dir)


def stream_hourly_arrivals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Events, incomplete events and late events per event-time hour."""
    out_dir = out_dir or _folder(spark, "stream_hourly_arrivals")
    _ingest(spark, root, out_dir)
    return st.read_hourly(spark, out_dir)


def stream_hub_alerts(spark: SparkSession, root: str, out_dir: str | None = None, limit: int = 50_000) -> DataFrame:
    """Vertices whose running degree passes the hub limit, with the event that took them over."""
    out_dir = out_dir or _folder(spark, "stream_hub_alerts")
    _ingest(spark, root, out_dir)
    return st.read_hub_alerts(spark, out_dir, limit)
