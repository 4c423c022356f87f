"""The edge arrival stream: first deliveries, clean edges, running aggregates.

Rows arrive in ``ingested_at`` order; an event redelivered repeats its
``event_id``, and only its earliest delivery counts. Late events (minutes to
days after ``event_time``) are kept and update every aggregate they touch.

:func:`ingest_stream` keeps the earliest delivery of each event in streaming state, on
disk, and appends what a batch changed to three tables: ``edges``, ``quarantine`` for events that lack an end,
and ``degree_changes``. Only events delivered before are looked up in what is stored. A
replayed batch replaces its own partitions, so neither restarts, nor the order of arrivals, nor
their split into batches alter a result.

The hourly counts and hub alerts are views of the first two tables, the running degrees are the sums of the
third. They are right after every batch, also when a late event or an earlier delivery changes an
hour or a crossing that was reported before.

:func:`merge_arrivals` is the batch counterpart: an idempotent upsert of any
set of arrivals into a table keyed by event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corrgraph.session import cut_lineage, path_exists
from corrgraph.sources.tables import ARRIVAL_SCHEMA

HOUR = 3600
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DELIVERY_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, event_time timestamp, ingested_at timestamp, origin string"
)


def hour_of(moment: str) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.expr(f"timestamp_seconds(unix_seconds({moment}) - pmod(unix_seconds({moment}), {HOUR}))")


def first_deliveries(arrivals: DataFrame, *more: Column) -> DataFrame:
    """The earliest row of every event: ``(event_id, src, dst, event_time, ingested_at, origin)``, and ``more`` aggregates.

    Rows equal in ``event_id`` and ``ingested_at`` are copies, so a struct
    minimum led by ``ingested_at`` picks one deterministically; it merges
    partially before the shuffle.
    """
    first = arrivals.groupBy("event_id").agg(
        F.min(F.struct("ingested_at", "src", "dst", "event_time", "origin")).alias("f"), *more
    )
    return first.select(
        "event_id", "f.src", "f.dst", "f.event_time", "f.ingested_at", "f.origin", *first.columns[2:]
    )


def complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def incomplete(df: DataFrame) -> DataFrame:
    return df.where(F.col("src").isNull() | F.col("dst").isNull())


def oriented(df: DataFrame) -> DataFrame:
    return df.withColumn("lo", F.least("src", "dst")).withColumn("hi", F.greatest("src", "dst")).drop(
        "src", "dst"
    ).withColumnRenamed("lo", "src").withColumnRenamed("hi", "dst")


def lateness_seconds(df: DataFrame) -> DataFrame:
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return df.withColumn("lateness_seconds", F.floor(micros / F.lit(1_000_000)).cast("long"))


def late_arrivals(arrivals: DataFrame, allowed_seconds: int = HOUR) -> DataFrame:
    """First deliveries more than ``allowed_seconds`` after their event time."""
    late = lateness_seconds(first_deliveries(arrivals)).where(
        F.unix_micros("ingested_at") - F.unix_micros("event_time") > F.lit(allowed_seconds * 1_000_000)
    )
    return late.select("event_id", "event_time", "ingested_at", "lateness_seconds")


def redeliveries(arrivals: DataFrame) -> DataFrame:
    """Events with two or more rows: ``(event_id, copies, first_ingested_at, last_ingested_at)``."""
    return (
        arrivals.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") >= 2)
    )


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an absent one is empty."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the edges and the quarantine in ``folder``, each with the batch that wrote it."""
    edges, quarantine = (_table(spark, f"{folder}/{name}", f"{DELIVERY_SCHEMA}, batch_id bigint") for name in ("edges", "quarantine"))
    return edges.unionByName(quarantine)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest delivery of each event stored in ``folder``."""
    return first_deliveries(_rows(spark, folder.rstrip("/")))


def _edges(deliveries: DataFrame) -> DataFrame:
    return oriented(complete(deliveries)).select("event_id", "src", "dst", "event_time")


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, target: str) -> DataFrame:
    """Upsert arrivals into the edge table ``<target>/edges``; return its edges, one for each event.

    Only events that are new, or that arrived earlier than the stored delivery, add
    rows, as new files. Events whose earliest delivery lacks an end go to ``<target>/quarantine`` instead.
    A rerun adds nothing, and any order and split of the arrivals gives the same edges.
    """
    target = target.rstrip("/")
    stored = _stored(spark, target).select("event_id", F.col("ingested_at").alias("known"))
    new = first_deliveries(arrivals).join(stored, "event_id", "left").where("known is null or ingested_at < known")
    new = cut_lineage(new.drop("known"))  # both tables must get their rows from the same state of the target
    oriented(complete(new)).write.mode("append").parquet(f"{target}/edges")
    incomplete(new).write.mode("append").parquet(f"{target}/quarantine")
    return _edges(_stored(spark, target))


def _store_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Append the events that a batch added or changed, and what this changes in the degrees."""

    def write(rows: DataFrame, name: str) -> None:
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        rows.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}")

    batch = cut_lineage(batch)
    repeated = batch.where("copies > 1").select("event_id")
    earlier = _rows(batch.sparkSession, out).where(F.col("batch_id") < batch_id).join(repeated, "event_id", "left_semi")
    known = cut_lineage(first_deliveries(earlier))
    times = known.select("event_id", F.col("ingested_at").alias("known"))
    new = batch.drop("copies").join(times, "event_id", "left").where("known is null or ingested_at < known")
    new = cut_lineage(new.drop("known"))
    replaced = known.join(new.select("event_id"), "event_id", "left_semi")
    ends = _ends(complete(new)).withColumn("change", F.lit(1)).unionByName(_ends(complete(replaced)).withColumn("change", F.lit(-1)))
    write(ends.groupBy("vertex").agg(F.sum("change").alias("change")).where("change != 0"), "degree_changes")
    write(oriented(complete(new)), "edges")
    write(incomplete(new), "quarantine")


def ingest_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the ingest query from the arrival files at ``source``, a folder or glob, into ``out_dir``.

    Writes the tables ``edges``, ``quarantine`` and ``degree_changes`` there; progress and state live
    in ``<out_dir>/_checkpoints/ingest``. Returns the running query.
    """
    out = out_dir.rstrip("/")
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = first_deliveries(reader.parquet(source), F.count(F.lit(1)).alias("copies"))
    writer = events.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/ingest")
    writer = writer.foreachBatch(lambda batch, batch_id: _store_batch(batch, batch_id, out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean edges of the events ingested so far: ``(event_id, src, dst, event_time)``."""
    return _edges(_stored(spark, out_dir))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events ingested so far whose counting delivery lacks an end."""
    return incomplete(_stored(spark, out_dir))


def read_degrees(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running degree of each vertex: ``(vertex, degree)``."""
    changes = _table(spark, f"{out_dir.rstrip('/')}/degree_changes", "vertex bigint, change bigint")
    return changes.groupBy("vertex").agg(F.sum("change").alias("degree")).where("degree > 0")


def read_hourly(spark: SparkSession, out_dir: str, allowed_seconds: int = HOUR) -> DataFrame:
    """Events, incomplete and late ones by UTC hour of ``event_time``."""
    late = F.unix_micros("ingested_at") - F.unix_micros("event_time") > F.lit(allowed_seconds * 1_000_000)
    return _stored(spark, out_dir).groupBy(hour_of("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("src").isNull() | F.col("dst").isNull()).alias("incomplete"),
        F.count_if(late).alias("late"),
    )


def read_hub_alerts(spark: SparkSession, out_dir: str, limit: int = 50_000) -> DataFrame:
    """Vertices whose running degree is above ``limit``, each with the event that took it there."""
    return hub_alerts_batch(read_ingested(spark, out_dir), limit)


def _ends(events: DataFrame) -> DataFrame:
    return events.select(F.explode(F.array("src", "dst")).alias("vertex"), "event_id", "event_time")


def first_crossing(events: DataFrame, vertices: DataFrame, limit: int) -> DataFrame:
    """For each listed vertex, the event that first takes its running degree above ``limit``.

    Events are taken in ``(event_time, event_id)`` order and each adds its
    ends at the vertex (2 for a self-loop). The search is two-level so that a
    hub's events never meet in one task: hourly totals locate the crossing
    hour, and only that hour's events are ranked. Returns
    ``(vertex, event_id, event_time)``.
    """
    ends = _ends(events).join(vertices.select("vertex"), "vertex", "left_semi")
    weighted = ends.groupBy("vertex", "event_id", "event_time").agg(F.count(F.lit(1)).alias("w")).withColumn(
        "hour", hour_of("event_time")
    )
    hourly = weighted.groupBy("vertex", "hour").agg(F.sum("w").alias("hw"))
    by_hour = Window.partitionBy("vertex").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    cum = hourly.withColumn("upto", F.sum("hw").over(by_hour)).withColumn("before", F.col("upto") - F.col("hw"))
    crossing_hour = (
        cum.where((F.col("upto") > limit) & (F.col("before") <= limit))
        .select("vertex", "hour", "before")
    )
    in_hour = weighted.join(crossing_hour, ["vertex", "hour"])
    by_event = Window.partitionBy("vertex", "hour").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = in_hour.withColumn("running", F.col("before") + F.sum("w").over(by_event))
    return (
        ranked.where((F.col("running") > limit) & (F.col("running") - F.col("w") <= limit))
        .select("vertex", "event_id", "event_time")
    )


def hub_alerts_batch(events: DataFrame, limit: int) -> DataFrame:
    """Hub alerts over a static table of counted events: ``(vertex, event_id, event_time, degree)``."""
    degs = _ends(events).groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))
    hubs = degs.where(F.col("degree") > limit)
    return first_crossing(events, hubs, limit).join(hubs, "vertex").select(
        "vertex", "event_id", "event_time", "degree"
    )
