"""Table access with declared schemas.

Jobs name their inputs by a table-set folder and a table name; the folder is
always an argument. Edge tables are read as ``src bigint, dst bigint`` with a
declared schema, so only those two columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "src bigint, dst bigint"
ASSIGNMENT_SCHEMA = "submission_id bigint, vertex bigint, cluster bigint"
MATCHING_SCHEMA = "submission_id bigint, src bigint, dst bigint"
SUBMISSION_SCHEMA = (
    "submission_id bigint, kind string, submitted_by string, submitted_at timestamp, note string"
)
ARRIVAL_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, event_time timestamp, ingested_at timestamp, origin string"
)
LINE_SCHEMA = "file string, line_no bigint, line string"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the table-set folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_edges(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An edge table ``(src, dst)`` as a bag, exactly as stored."""
    return read_table(spark, root, name, EDGE_SCHEMA)


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions", SUBMISSION_SCHEMA)


def read_clusterings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clusterings", ASSIGNMENT_SCHEMA)


def read_matchings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matchings", MATCHING_SCHEMA)


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_arrivals", ARRIVAL_SCHEMA)


def read_edge_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_lines", LINE_SCHEMA)


def read_entities(spark: SparkSession, root: str) -> DataFrame:
    """The true entity of each record: ``(record_id, entity_id)``."""
    return read_table(spark, root, "record_entities", "record_id bigint, entity_id bigint")
