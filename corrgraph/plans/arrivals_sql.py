"""Reference SQL (DuckDB dialect) for the arrival-stream jobs of the same names."""

FIRST_DELIVERIES = """
WITH f AS (
  SELECT event_id, src, dst, event_time, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rk FROM edge_arrivals)
  WHERE rk = 1)
"""

ARRIVAL_REDELIVERIES = """
SELECT event_id, count(*)::BIGINT AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM edge_arrivals GROUP BY event_id HAVING count(*) >= 2
"""

LATE_ARRIVALS = FIRST_DELIVERIES + """
SELECT event_id, event_time, ingested_at,
       ((epoch_us(ingested_at) - epoch_us(event_time)) // 1000000)::BIGINT AS lateness_seconds
FROM f WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000
"""

INGEST_EDGE_STREAM = FIRST_DELIVERIES + """
SELECT event_id, least(src, dst) AS src, greatest(src, dst) AS dst, event_time
FROM f WHERE src IS NOT NULL AND dst IS NOT NULL
"""

MERGE_EDGE_ARRIVALS = INGEST_EDGE_STREAM

STREAM_DEGREES = FIRST_DELIVERIES + """
SELECT vertex, count(*)::BIGINT AS degree FROM (
  SELECT src AS vertex FROM f WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL SELECT dst FROM f WHERE src IS NOT NULL AND dst IS NOT NULL) GROUP BY ALL
"""

STREAM_HOURLY_ARRIVALS = FIRST_DELIVERIES + """
SELECT date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS events,
       count(CASE WHEN src IS NULL OR dst IS NULL THEN 1 END)::BIGINT AS incomplete,
       count(CASE WHEN epoch_us(ingested_at) - epoch_us(event_time) > 3600000000 THEN 1 END)::BIGINT AS late
FROM f GROUP BY ALL
"""
