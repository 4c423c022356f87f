"""Reference SQL (DuckDB dialect) for the follower-graph jobs of the same names.

Priorities are ``('0x' || substr(md5('<seed>:<id>'), 1, 15))::BIGINT``; an
arg-min is ``arg_min(x, (priority, x))``.
"""

CANONICAL_EDGES = "SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM social_edges"

SIMPLE_EDGES = """
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM social_edges WHERE src <> dst
"""

GRAPH_VERTICES = "SELECT src AS vertex FROM social_edges UNION SELECT dst FROM social_edges"

VERTEX_DEGREES = """
SELECT vertex, count(*)::BIGINT AS degree
FROM (SELECT src AS vertex FROM social_edges UNION ALL SELECT dst FROM social_edges) GROUP BY ALL
"""

GRAPH_STATS = """
WITH d AS (
  SELECT 'social_edges' AS graph, vertex, count(*) AS degree
  FROM (SELECT src AS vertex FROM social_edges UNION ALL SELECT dst FROM social_edges) GROUP BY ALL
  UNION ALL
  SELECT 'match_edges', vertex, count(*)
  FROM (SELECT src AS vertex FROM match_edges UNION ALL SELECT dst FROM match_edges) GROUP BY ALL)
SELECT t.graph, coalesce(count(d.vertex), 0)::BIGINT AS n_vertices,
       (coalesce(sum(d.degree), 0) // 2)::BIGINT AS n_edges, coalesce(max(d.degree), 0)::BIGINT AS max_degree
FROM (VALUES ('social_edges'), ('match_edges')) t(graph) LEFT JOIN d USING (graph) GROUP BY t.graph
"""

EDGE_QUALITY_REPORT = """
WITH r AS (
  SELECT 'social_edges' AS graph, src, dst FROM social_edges
  UNION ALL SELECT 'match_edges', src, dst FROM match_edges),
p AS (
  SELECT graph, least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n,
         bool_or(src < dst) AS fwd, bool_or(src > dst) AS bwd
  FROM r GROUP BY ALL)
SELECT graph, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_pairs, (sum(n) - count(*))::BIGINT AS n_repeats,
       count(CASE WHEN fwd AND bwd THEN 1 END)::BIGINT AS n_reversed,
       coalesce(sum(CASE WHEN a = b THEN n END), 0)::BIGINT AS n_self_loops
FROM p GROUP BY graph
"""

REPEATED_EDGES = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*)::BIGINT AS n
FROM social_edges GROUP BY ALL HAVING count(*) >= 2
"""

DEGREE_BANDS = """
WITH d AS (SELECT vertex, count(*) AS degree
           FROM (SELECT src AS vertex FROM social_edges UNION ALL SELECT dst FROM social_edges) GROUP BY ALL)
SELECT (floor(log2(degree)) + 1)::INT AS band, count(*)::BIGINT AS n_vertices,
       min(degree)::BIGINT AS min_degree, max(degree)::BIGINT AS max_degree
FROM d GROUP BY ALL
"""

TOP_HUBS = """
WITH d AS (SELECT vertex, count(*)::BIGINT AS degree
           FROM (SELECT src AS vertex FROM social_edges UNION ALL SELECT dst FROM social_edges) GROUP BY ALL)
SELECT rank::INT AS rank, vertex, degree FROM (
  SELECT row_number() OVER (ORDER BY degree DESC, vertex) AS rank, vertex, degree FROM d) WHERE rank <= 100
"""

HUB_VERTICES = VERTEX_DEGREES + " HAVING count(*) > 50000"

VERTEX_PRIORITIES = """
SELECT vertex, ('0x' || substr(md5('0:' || vertex::VARCHAR), 1, 15))::BIGINT AS priority
FROM (SELECT src AS vertex FROM social_edges UNION SELECT dst FROM social_edges)
"""

MIN_NEIGHBOR_CLUSTERING = """
WITH v AS (SELECT src AS vertex FROM social_edges UNION SELECT dst FROM social_edges),
nb AS (
  SELECT src AS vertex, dst AS nbr FROM social_edges UNION ALL SELECT dst, src FROM social_edges
  UNION ALL SELECT vertex, vertex FROM v),
pr AS (SELECT vertex AS nbr, ('0x' || substr(md5('0:' || vertex::VARCHAR), 1, 15))::BIGINT AS p FROM v)
SELECT vertex, arg_min(nbr, (p, nbr)) AS cluster FROM nb JOIN pr USING (nbr) GROUP BY vertex
"""

STRATIFIED_PRIORITIES = """
WITH d AS (SELECT vertex, count(*) AS degree
           FROM (SELECT src AS vertex FROM social_edges UNION ALL SELECT dst FROM social_edges) GROUP BY ALL)
SELECT vertex, (floor(log2(degree)) + 1)::INT AS band,
       ('0x' || substr(md5('0:' || vertex::VARCHAR), 1, 15))::BIGINT AS priority
FROM d
"""

CHOOSE_STRATEGY = """
WITH s AS (""" + GRAPH_STATS + """)
SELECT graph,
       CASE WHEN max_degree > 50000 THEN 'heavy_tail' WHEN n_edges < 1000000 THEN 'sparse' ELSE 'default' END
         AS strategy,
       (CASE WHEN max_degree > 50000 THEN 3 WHEN n_edges < 1000000 THEN 2 ELSE 3 END)::INT AS max_sweeps,
       (CASE WHEN max_degree > 50000 THEN 50000 END)::BIGINT AS max_degree
FROM s
"""
