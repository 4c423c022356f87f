"""Arrival stream: batch splits, restarts, and agreement with the batch definitions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from corrgraph.plans import arrivals as jobs
from corrgraph.streaming import arrivals as st

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up arrival rows: redeliveries, a late event, null ends and a self-loop.
ROWS = [
    (1, 5, 2, at(0), at(1), "web"),
    (2, 2, 3, at(5), at(6), "ios"),
    (1, 5, 2, at(0), at(30), "web"),
    (3, None, 4, at(10), at(11), None),
    (4, 7, 7, at(20), at(21), "api"),
    (5, 3, 9, at(2), at(200), "bulk_import"),
    (2, 2, 3, at(5), at(6), "ios"),
    (6, 9, 2, at(70), at(71), "android"),
    (3, None, 4, at(10), at(300), None),
]
SCHEMA = "event_id long, src long, dst long, event_time timestamp, ingested_at timestamp, origin string"


def write_batches(spark, folder, sizes):
    os.makedirs(folder)
    start = 0
    for i, n in enumerate(sizes):
        chunk = ROWS[start : start + n]
        start += n
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def expected(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = st.first_deliveries(df)
    return sorted(tuple(r) for r in st.oriented(st.complete(first)).select("event_id", "src", "dst", "event_time").collect())


def test_batches_and_restart_give_batch_result(spark, scratch):
    src = write_batches(spark, os.path.join(scratch, "in"), [2, 3, 4])
    out = os.path.join(scratch, "out")
    st.ingest_stream(spark, src + "/*", out, max_files_per_trigger=1).awaitTermination()
    once = sorted(tuple(r) for r in st.read_ingested(spark, out).collect())
    assert once == expected(spark)
    st.ingest_stream(spark, src + "/*", out, max_files_per_trigger=1).awaitTermination()
    again = sorted(tuple(r) for r in st.read_ingested(spark, out).collect())
    assert again == once
    degs = {r["vertex"]: r["degree"] for r in st.read_degrees(spark, out).collect()}
    assert degs == {2: 3, 3: 2, 5: 1, 7: 2, 9: 2}
    hours = {r["hour"]: tuple(r)[1:] for r in st.read_hourly(spark, out).collect()}
    assert hours == {T0: (5, 1, 1), T0 + dt.timedelta(hours=1): (1, 0, 0)}
    alerts = {r["vertex"]: (r["event_id"], r["degree"]) for r in st.read_hub_alerts(spark, out, limit=2).collect()}
    assert alerts == {2: (6, 3)}


def test_merge_is_idempotent(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = os.path.join(scratch, "t")
    st.merge_arrivals(spark, df.limit(4), target)
    st.merge_arrivals(spark, df, target)
    out = st.merge_arrivals(spark, df, target)
    assert sorted(tuple(r) for r in out.collect()) == expected(spark)


def test_hub_alerts_batch_matches_stream_definition(spark):
    df = st.oriented(st.complete(st.first_deliveries(spark.createDataFrame(ROWS, SCHEMA))))
    got = {r["vertex"]: (r["event_id"], r["degree"]) for r in st.hub_alerts_batch(df, 1).collect()}
    assert got[2] == (2, 3)
    assert got[7] == (4, 2)


def test_order_of_arrival_and_batches_do_not_matter(spark, scratch):
    # the earliest delivery lacks an end and comes last
    rows = [(1, 5, 2, at(0), at(9), "web"), (2, 3, 4, at(1), at(2), "web"), (1, None, 2, at(0), at(1), "web")]
    for name, parts in (("split", [rows[:1], rows[1:2], rows[2:]]), ("whole", [rows])):
        for i, part in enumerate(parts):
            df = spark.createDataFrame(part, SCHEMA)
            df.coalesce(1).write.parquet(f"{scratch}/{name}/in.parquet/p{i}")
            merged = st.merge_arrivals(spark, df, f"{scratch}/{name}/merged")
        st.ingest_stream(spark, f"{scratch}/{name}/in.parquet/*", f"{scratch}/{name}/out", max_files_per_trigger=1).awaitTermination()
        assert [r.event_id for r in merged.collect()] == [2]
        assert [r.event_id for r in st.read_ingested(spark, f"{scratch}/{name}/out").collect()] == [2]
        assert [r.event_id for r in st.read_quarantine(spark, f"{scratch}/{name}/out").collect()] == [1]
        # the degrees that event 1 had given before its earliest delivery came are taken back
        assert {r.vertex: r.degree for r in st.read_degrees(spark, f"{scratch}/{name}/out").collect()} == {3: 1, 4: 1}


def test_edges_and_quarantine_are_stored_apart_and_once(spark, scratch):
    src = write_batches(spark, f"{scratch}/in", [2, 3, 4])
    st.ingest_stream(spark, src + "/*", f"{scratch}/out", max_files_per_trigger=1).awaitTermination()
    for _ in range(2):
        st.merge_arrivals(spark, spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/merged")
    for folder in ("out", "merged"):
        edges = spark.read.parquet(f"{scratch}/{folder}/edges").select("event_id", "src", "dst", "event_time")
        assert sorted(map(tuple, edges.collect())) == expected(spark)
        assert [r.event_id for r in spark.read.parquet(f"{scratch}/{folder}/quarantine").collect()] == [3]


def test_a_repeated_batch_replaces_its_own_rows(spark, scratch):
    batch = st.first_deliveries(spark.createDataFrame(ROWS, SCHEMA), F.count("*").alias("copies"))
    for batch_id, earlier_copies in ((0, 0), (0, 0), (1, 1)):
        st._store_batch(batch.withColumn("copies", F.col("copies") + earlier_copies), batch_id, f"{scratch}/out")
    assert {r.vertex: r.degree for r in st.read_degrees(spark, f"{scratch}/out").where("vertex in (2, 7)").collect()} == {2: 3, 7: 2}


def test_a_table_in_a_folder_is_read_whole(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{scratch}/edge_arrivals.parquet")
    assert jobs.ingest_edge_stream(spark, scratch).count() == len(expected(spark))


def test_hours_are_utc_in_any_session(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch}/edge_arrivals.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    hours = jobs.stream_hourly_arrivals(spark, scratch).selectExpr("unix_seconds(hour) as s", "events")
    want = sorted(map(tuple, hours.collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = jobs.stream_hourly_arrivals(spark, scratch).selectExpr("unix_seconds(hour) as s", "events")
        assert sorted(map(tuple, hours.collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
