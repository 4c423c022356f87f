"""Reference SQL (DuckDB dialect) for the graphs derived from the shared tables."""

SIMILAR_PARTS_GRAPH = """
SELECT a.p_partkey AS src, b.p_partkey AS dst
FROM part a JOIN part b
  ON a.p_brand = b.p_brand AND a.p_type = b.p_type
 AND a.p_partkey < b.p_partkey AND abs(a.p_size - b.p_size) <= 10
"""

TRADE_GRAPH = """
SELECT DISTINCT least(2 * o_custkey, 2 * l_suppkey + 1)::BIGINT AS src,
                greatest(2 * o_custkey, 2 * l_suppkey + 1)::BIGINT AS dst
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
WHERE l_quantity >= 48 AND o_custkey IS NOT NULL AND l_suppkey IS NOT NULL
"""

RAW_LINEITEM_GRAPH = """
SELECT least(l_partkey, l_suppkey)::BIGINT AS src, greatest(l_partkey, l_suppkey)::BIGINT AS dst
FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
"""

CLUSTER_SIMILAR_PARTS = """
WITH e AS (""" + SIMILAR_PARTS_GRAPH + """),
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e),
nb AS (SELECT src AS vertex, dst AS nbr FROM e UNION ALL SELECT dst, src FROM e UNION ALL SELECT vertex, vertex FROM v),
pr AS (SELECT vertex AS nbr, ('0x' || substr(md5('0:' || vertex::VARCHAR), 1, 15))::BIGINT AS p FROM v),
a AS (SELECT vertex, arg_min(nbr, (p, nbr)) AS cluster FROM nb JOIN pr USING (nbr) GROUP BY vertex),
le AS (SELECT a1.cluster AS c1, a2.cluster AS c2 FROM e JOIN a a1 ON a1.vertex = e.src JOIN a a2 ON a2.vertex = e.dst),
s AS (SELECT cluster, count(*) AS size FROM a GROUP BY ALL)
SELECT (SELECT count(*) FROM s)::BIGINT AS n_clusters,
       ((SELECT count(*) FROM le) - 2 * (SELECT count(*) FROM le WHERE c1 = c2)
        + (SELECT coalesce(sum(size * (size - 1) // 2), 0) FROM s))::BIGINT AS disagreements
"""
