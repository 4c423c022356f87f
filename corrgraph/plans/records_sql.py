"""Reference SQL (DuckDB dialect) for the record-graph and submission jobs.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the job of the same name returns. Tests run both and
compare. Aggregates use BIGINT casts and integer division (``//``).
"""

VALID_CLUSTERINGS = """
WITH g AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM match_edges),
gv AS (SELECT src AS vertex FROM g UNION SELECT dst FROM g),
cs AS (SELECT submission_id FROM submissions WHERE kind = 'clustering'),
r AS (SELECT c.submission_id, c.vertex, c.cluster FROM clusterings c JOIN cs USING (submission_id)),
lv AS (SELECT DISTINCT submission_id, vertex FROM r),
dup AS (SELECT DISTINCT submission_id FROM r GROUP BY submission_id, vertex HAVING count(*) > 1),
ext AS (SELECT DISTINCT submission_id FROM lv WHERE vertex NOT IN (SELECT vertex FROM gv)),
hit AS (SELECT submission_id, count(*) AS n FROM lv WHERE vertex IN (SELECT vertex FROM gv) GROUP BY submission_id),
checks AS (
  SELECT cs.submission_id,
         CASE WHEN cs.submission_id IN (SELECT submission_id FROM dup) THEN 'duplicate_vertex'
              WHEN cs.submission_id IN (SELECT submission_id FROM ext)
                OR coalesce(hit.n, 0) <> (SELECT count(*) FROM gv) THEN 'vertex_set_mismatch'
         END AS failure
  FROM cs LEFT JOIN hit USING (submission_id)),
valid AS (SELECT submission_id FROM checks WHERE failure IS NULL),
a AS (SELECT r.submission_id, r.vertex, r.cluster FROM r JOIN valid USING (submission_id)),
le AS (
  SELECT a1.submission_id, g.src, g.dst, a1.cluster AS src_cluster, a2.cluster AS dst_cluster
  FROM g JOIN a a1 ON a1.vertex = g.src JOIN a a2 ON a2.vertex = g.dst AND a2.submission_id = a1.submission_id),
sizes AS (SELECT submission_id, cluster, count(*)::BIGINT AS size FROM a GROUP BY ALL),
inner_e AS (
  SELECT submission_id, src_cluster AS cluster, count(*)::BIGINT AS internal_edges
  FROM le WHERE src_cluster = dst_cluster GROUP BY ALL),
ends AS (
  SELECT submission_id, src AS vertex, src_cluster AS cluster, dst_cluster AS other FROM le
  UNION ALL
  SELECT submission_id, dst, dst_cluster, src_cluster FROM le),
scd AS (
  SELECT a.submission_id, a.vertex, a.cluster, s.size,
         count(e.vertex)::BIGINT AS degree,
         count(CASE WHEN e.cluster = e.other THEN 1 END)::BIGINT AS same
  FROM a JOIN sizes s USING (submission_id, cluster)
  LEFT JOIN ends e ON e.submission_id = a.submission_id AND e.vertex = a.vertex
  GROUP BY ALL)
"""

LABEL_EDGES = VALID_CLUSTERINGS + "SELECT submission_id, src, dst, src_cluster, dst_cluster FROM le"

CLUSTER_SIZES = VALID_CLUSTERINGS + "SELECT submission_id, cluster, size FROM sizes"

CLUSTER_COUNT = VALID_CLUSTERINGS + """
SELECT submission_id, count(DISTINCT cluster)::BIGINT AS n_clusters FROM a GROUP BY ALL
"""

CUT_EDGES = VALID_CLUSTERINGS + """
SELECT v.submission_id, count(le.src)::BIGINT AS cut_edges
FROM valid v LEFT JOIN le ON le.submission_id = v.submission_id AND le.src_cluster <> le.dst_cluster
GROUP BY ALL
"""

INTERNAL_EDGES = VALID_CLUSTERINGS + """
SELECT s.submission_id, s.cluster, coalesce(i.internal_edges, 0)::BIGINT AS internal_edges
FROM sizes s LEFT JOIN inner_e i USING (submission_id, cluster)
"""

MISSING_PAIRS = VALID_CLUSTERINGS + """
SELECT s.submission_id, s.cluster, s.size,
       (s.size * (s.size - 1) // 2 - coalesce(i.internal_edges, 0))::BIGINT AS missing_pairs
FROM sizes s LEFT JOIN inner_e i USING (submission_id, cluster)
"""

DISAGREEMENTS = VALID_CLUSTERINGS + """,
m AS (SELECT count(*)::BIGINT AS m FROM g),
ii AS (SELECT submission_id, sum(internal_edges)::BIGINT AS i FROM inner_e GROUP BY ALL),
pp AS (SELECT submission_id, sum(size * (size - 1) // 2)::BIGINT AS p FROM sizes GROUP BY ALL)
SELECT v.submission_id,
       (m.m - coalesce(ii.i, 0))::BIGINT AS cut_edges,
       (coalesce(pp.p, 0) - coalesce(ii.i, 0))::BIGINT AS missing_pairs,
       (m.m - 2 * coalesce(ii.i, 0) + coalesce(pp.p, 0))::BIGINT AS disagreements
FROM valid v CROSS JOIN m LEFT JOIN ii USING (submission_id) LEFT JOIN pp USING (submission_id)
"""

SAME_CLUSTER_DEGREE = VALID_CLUSTERINGS + "SELECT submission_id, vertex, cluster, size, degree, same FROM scd"

VERTEX_DISAGREEMENTS = VALID_CLUSTERINGS + """
SELECT submission_id, vertex, ((size - 1 - same) + (degree - same))::BIGINT AS disagreements FROM scd
"""

CLUSTER_REPORT = VALID_CLUSTERINGS + """,
cut AS (
  SELECT submission_id, cluster, count(*)::BIGINT AS cut_edges FROM (
    SELECT submission_id, src_cluster AS cluster FROM le WHERE src_cluster <> dst_cluster
    UNION ALL
    SELECT submission_id, dst_cluster FROM le WHERE src_cluster <> dst_cluster) GROUP BY ALL)
SELECT s.submission_id, s.cluster, s.size,
       coalesce(i.internal_edges, 0)::BIGINT AS internal_edges,
       (s.size * (s.size - 1) // 2 - coalesce(i.internal_edges, 0))::BIGINT AS missing_pairs,
       coalesce(c.cut_edges, 0)::BIGINT AS cut_edges
FROM sizes s LEFT JOIN inner_e i USING (submission_id, cluster) LEFT JOIN cut c USING (submission_id, cluster)
"""

CLUSTERING_SUMMARY = VALID_CLUSTERINGS + """,
m AS (SELECT count(*)::BIGINT AS m, count(CASE WHEN src = dst THEN 1 END)::BIGINT AS loops FROM g),
ii AS (SELECT submission_id, sum(internal_edges)::BIGINT AS i FROM inner_e GROUP BY ALL),
ss AS (SELECT submission_id, sum(size)::BIGINT AS n_vertices, count(*)::BIGINT AS n_clusters,
              max(size)::BIGINT AS largest_cluster, count(CASE WHEN size = 1 THEN 1 END)::BIGINT AS singletons,
              sum(size * (size - 1) // 2)::BIGINT AS p
       FROM sizes GROUP BY ALL)
SELECT v.submission_id, coalesce(ss.n_vertices, 0)::BIGINT AS n_vertices, m.m AS n_edges,
       coalesce(ss.n_clusters, 0)::BIGINT AS n_clusters, coalesce(ss.largest_cluster, 0)::BIGINT AS largest_cluster,
       coalesce(ss.singletons, 0)::BIGINT AS singletons,
       (m.m - 2 * coalesce(ii.i, 0) + coalesce(ss.p, 0))::BIGINT AS disagreements,
       (m.m - 2 * m.loops)::BIGINT AS singleton_cost
FROM valid v CROSS JOIN m LEFT JOIN ss USING (submission_id) LEFT JOIN ii USING (submission_id)
"""

CLUSTER_LINKS = VALID_CLUSTERINGS + """
SELECT submission_id, vertex, other AS target, count(*)::BIGINT AS links FROM ends GROUP BY ALL
"""

MOVE_CANDIDATES = VALID_CLUSTERINGS + """,
links AS (SELECT submission_id, vertex, other AS target, count(*)::BIGINT AS p FROM ends GROUP BY ALL),
cand AS (
  SELECT l.submission_id, l.vertex, a.cluster AS own, l.target, l.p AS p_t,
         coalesce(o.p, 0) AS p_c, st.size AS s_t, sc.size AS s_c
  FROM links l
  JOIN a ON a.submission_id = l.submission_id AND a.vertex = l.vertex
  JOIN sizes st ON st.submission_id = l.submission_id AND st.cluster = l.target
  JOIN sizes sc ON sc.submission_id = l.submission_id AND sc.cluster = a.cluster
  LEFT JOIN links o ON o.submission_id = l.submission_id AND o.vertex = l.vertex AND o.target = a.cluster)
"""

PROPOSE_MOVES = MOVE_CANDIDATES + """
SELECT submission_id, vertex, target, delta FROM (
  SELECT submission_id, vertex, target, (2 * p_c - 2 * p_t + s_t - s_c)::BIGINT AS delta,
         row_number() OVER (PARTITION BY submission_id, vertex
                            ORDER BY 2 * p_c - 2 * p_t + s_t - s_c, target) AS rk
  FROM cand WHERE target <> own)
WHERE rk = 1 AND delta < 0
"""

PROPOSE_MOVES_EXACT = MOVE_CANDIDATES + """
SELECT submission_id, vertex, target, delta FROM (
  SELECT submission_id, vertex, target, (2 * p_c - 2 * p_t + s_t - s_c + 1)::BIGINT AS delta,
         row_number() OVER (PARTITION BY submission_id, vertex
                            ORDER BY 2 * p_c - 2 * p_t + s_t - s_c, target) AS rk
  FROM cand WHERE target <> own)
WHERE rk = 1 AND delta < 0
"""

PROPOSE_MOVES_HUB = MOVE_CANDIDATES + """,
deg AS (SELECT submission_id, vertex, count(*) AS d FROM ends GROUP BY ALL)
SELECT submission_id, vertex, target, score FROM (
  SELECT c.submission_id, c.vertex, c.own, c.target, (2 * p_t - s_t - s_c + p_c)::BIGINT AS score,
         row_number() OVER (PARTITION BY c.submission_id, c.vertex
                            ORDER BY 2 * p_t - s_t - s_c + p_c, c.target) AS rk
  FROM cand c JOIN deg d USING (submission_id, vertex) WHERE d.d <= 50000)
WHERE rk = 1 AND score < 0 AND target <> own
"""

APPLY_MOVES = PROPOSE_MOVES.replace(
    "SELECT submission_id, vertex, target, delta FROM (",
    "SELECT a.submission_id, a.vertex, coalesce(mv.target, a.cluster) AS cluster FROM a LEFT JOIN (\n"
    "SELECT submission_id, vertex, target, delta FROM (",
) + ") mv USING (submission_id, vertex)"

CLUSTERING_CHECKS = VALID_CLUSTERINGS

VERIFY_CLUSTERING = VALID_CLUSTERINGS + """,
res AS (
  SELECT submission_id, count(DISTINCT cluster)::BIGINT AS n_clusters FROM a GROUP BY ALL),
cost AS (
  SELECT submission_id, (sum((size - 1 - same) + (degree - same)) // 2)::BIGINT AS disagreements
  FROM scd GROUP BY ALL)
SELECT c.submission_id, c.failure IS NULL AS valid, c.failure,
       CASE WHEN c.failure IS NULL THEN coalesce(res.n_clusters, 0) END::BIGINT AS n_clusters,
       CASE WHEN c.failure IS NULL THEN coalesce(cost.disagreements, 0) END::BIGINT AS disagreements
FROM checks c LEFT JOIN res USING (submission_id) LEFT JOIN cost USING (submission_id)
"""

DUPLICATE_VERTICES = """
SELECT c.submission_id, c.vertex, count(*)::BIGINT AS n
FROM clusterings c JOIN submissions s ON s.submission_id = c.submission_id AND s.kind = 'clustering'
GROUP BY ALL HAVING count(*) >= 2
"""

VERTEX_MISMATCHES = """
WITH g AS (SELECT src AS vertex FROM match_edges UNION SELECT dst FROM match_edges),
cs AS (SELECT submission_id FROM submissions WHERE kind = 'clustering'),
lv AS (SELECT DISTINCT c.submission_id, c.vertex FROM clusterings c JOIN cs USING (submission_id))
SELECT cs.submission_id, g.vertex, 'missing' AS side FROM cs CROSS JOIN g
WHERE NOT EXISTS (SELECT 1 FROM lv WHERE lv.submission_id = cs.submission_id AND lv.vertex = g.vertex)
UNION ALL
SELECT submission_id, vertex, 'extra' FROM lv WHERE vertex NOT IN (SELECT vertex FROM g)
"""

MATCHING_CHECKS = """
WITH g AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM match_edges),
ms AS (SELECT submission_id FROM submissions WHERE kind = 'matching'),
p AS (SELECT m.submission_id, least(m.src, m.dst) AS src, greatest(m.src, m.dst) AS dst
      FROM matchings m JOIN ms USING (submission_id)),
dup AS (SELECT DISTINCT submission_id FROM p GROUP BY submission_id, src, dst HAVING count(*) > 1),
foreign_ AS (SELECT DISTINCT submission_id FROM p WHERE (src, dst) NOT IN (SELECT (src, dst) FROM g)),
shared AS (SELECT DISTINCT submission_id FROM (
             SELECT submission_id, src AS v FROM p UNION ALL SELECT submission_id, dst FROM p)
           GROUP BY submission_id, v HAVING count(*) >= 2),
sz AS (SELECT submission_id, count(*)::BIGINT AS n FROM p GROUP BY ALL),
verdict AS (
  SELECT ms.submission_id,
         CASE WHEN ms.submission_id IN (SELECT submission_id FROM dup) THEN 'duplicate_edge'
              WHEN ms.submission_id IN (SELECT submission_id FROM foreign_) THEN 'not_in_graph'
              WHEN ms.submission_id IN (SELECT submission_id FROM shared) THEN 'shared_vertex' END AS failure,
         coalesce(sz.n, 0) AS n
  FROM ms LEFT JOIN sz USING (submission_id))
"""

VERIFY_MATCHING = MATCHING_CHECKS + """
SELECT submission_id, failure IS NULL AS valid, failure, CASE WHEN failure IS NULL THEN n END::BIGINT AS size
FROM verdict
"""

DUPLICATE_MATCHES = MATCHING_CHECKS + """
SELECT submission_id, src, dst, count(*)::BIGINT AS n FROM p GROUP BY ALL HAVING count(*) >= 2
"""

FOREIGN_MATCHES = MATCHING_CHECKS + """
SELECT DISTINCT submission_id, src, dst FROM p WHERE (src, dst) NOT IN (SELECT (src, dst) FROM g)
"""

CONFLICTING_VERTICES = MATCHING_CHECKS + """
SELECT submission_id, v AS vertex, count(*)::BIGINT AS degree FROM (
  SELECT submission_id, src AS v FROM p UNION ALL SELECT submission_id, dst FROM p)
GROUP BY ALL HAVING count(*) >= 2
"""

UNMATCHED_FREE_EDGES = MATCHING_CHECKS + """,
valid AS (SELECT submission_id FROM verdict WHERE failure IS NULL),
mv AS (SELECT DISTINCT submission_id, v FROM (
         SELECT submission_id, src AS v FROM p UNION ALL SELECT submission_id, dst FROM p))
SELECT valid.submission_id, g.src, g.dst FROM valid CROSS JOIN g
WHERE g.src <> g.dst
  AND NOT EXISTS (SELECT 1 FROM mv WHERE mv.submission_id = valid.submission_id AND mv.v = g.src)
  AND NOT EXISTS (SELECT 1 FROM mv WHERE mv.submission_id = valid.submission_id AND mv.v = g.dst)
"""
