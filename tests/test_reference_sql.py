"""Every job that plain SQL can state is compared with its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from corrgraph.plans import (
    arrivals,
    arrivals_sql,
    follower,
    follower_sql,
    records,
    records_sql,
    shared_graphs,
    shared_graphs_sql,
)

TABLES = [
    "social_edges", "match_edges", "clusterings", "matchings", "submissions",
    "edge_arrivals", "part", "orders", "lineitem",
]

CASES = {
    "canonical_edges": (follower.canonical_edges, follower_sql.CANONICAL_EDGES),
    "simple_edges": (follower.simple_edges, follower_sql.SIMPLE_EDGES),
    "graph_vertices": (follower.graph_vertices, follower_sql.GRAPH_VERTICES),
    "vertex_degrees": (follower.vertex_degrees, follower_sql.VERTEX_DEGREES),
    "graph_stats": (follower.graph_stats, follower_sql.GRAPH_STATS),
    "edge_quality_report": (follower.edge_quality_report, follower_sql.EDGE_QUALITY_REPORT),
    "repeated_edges": (follower.repeated_edges, follower_sql.REPEATED_EDGES),
    "degree_bands": (follower.degree_bands, follower_sql.DEGREE_BANDS),
    "top_hubs": (follower.top_hubs, follower_sql.TOP_HUBS),
    "hub_vertices": (follower.hub_vertices, follower_sql.HUB_VERTICES),
    "vertex_priorities": (follower.vertex_priorities, follower_sql.VERTEX_PRIORITIES),
    "min_neighbor_clustering": (follower.min_neighbor_clustering, follower_sql.MIN_NEIGHBOR_CLUSTERING),
    "stratified_priorities": (follower.stratified_priorities, follower_sql.STRATIFIED_PRIORITIES),
    "choose_strategy": (follower.choose_strategy, follower_sql.CHOOSE_STRATEGY),
    "label_edges": (records.label_edges, records_sql.LABEL_EDGES),
    "cluster_sizes": (records.cluster_sizes, records_sql.CLUSTER_SIZES),
    "cluster_count": (records.cluster_count, records_sql.CLUSTER_COUNT),
    "cut_edges": (records.cut_edges, records_sql.CUT_EDGES),
    "internal_edges": (records.internal_edges, records_sql.INTERNAL_EDGES),
    "missing_pairs": (records.missing_pairs, records_sql.MISSING_PAIRS),
    "disagreements": (records.disagreements, records_sql.DISAGREEMENTS),
    "same_cluster_degree": (records.same_cluster_degree, records_sql.SAME_CLUSTER_DEGREE),
    "vertex_disagreements": (records.vertex_disagreements, records_sql.VERTEX_DISAGREEMENTS),
    "cluster_report": (records.cluster_report, records_sql.CLUSTER_REPORT),
    "clustering_summary": (records.clustering_summary, records_sql.CLUSTERING_SUMMARY),
    "cluster_links": (records.cluster_links, records_sql.CLUSTER_LINKS),
    "propose_moves": (records.propose_moves, records_sql.PROPOSE_MOVES),
    "propose_moves_exact": (records.propose_moves_exact, records_sql.PROPOSE_MOVES_EXACT),
    "propose_moves_hub": (records.propose_moves_hub, records_sql.PROPOSE_MOVES_HUB),
    "apply_moves": (records.apply_moves, records_sql.APPLY_MOVES),
    "verify_clustering": (records.verify_clustering, records_sql.VERIFY_CLUSTERING),
    "duplicate_vertices": (records.duplicate_vertices, records_sql.DUPLICATE_VERTICES),
    "vertex_mismatches": (records.vertex_mismatches, records_sql.VERTEX_MISMATCHES),
    "verify_matching": (records.verify_matching, records_sql.VERIFY_MATCHING),
    "duplicate_matches": (records.duplicate_matches, records_sql.DUPLICATE_MATCHES),
    "foreign_matches": (records.foreign_matches, records_sql.FOREIGN_MATCHES),
    "conflicting_vertices": (records.conflicting_vertices, records_sql.CONFLICTING_VERTICES),
    "unmatched_free_edges": (records.unmatched_free_edges, records_sql.UNMATCHED_FREE_EDGES),
    "similar_parts_graph": (shared_graphs.similar_parts_graph, shared_graphs_sql.SIMILAR_PARTS_GRAPH),
    "trade_graph": (shared_graphs.trade_graph, shared_graphs_sql.TRADE_GRAPH),
    "raw_lineitem_graph": (shared_graphs.raw_lineitem_graph, shared_graphs_sql.RAW_LINEITEM_GRAPH),
    "cluster_similar_parts": (shared_graphs.cluster_similar_parts, shared_graphs_sql.CLUSTER_SIMILAR_PARTS),
    "arrival_redeliveries": (arrivals.arrival_redeliveries, arrivals_sql.ARRIVAL_REDELIVERIES),
    "late_arrivals": (arrivals.late_arrivals, arrivals_sql.LATE_ARRIVALS),
    "ingest_edge_stream": (arrivals.ingest_edge_stream, arrivals_sql.INGEST_EDGE_STREAM),
    "merge_edge_arrivals": (arrivals.merge_edge_arrivals, arrivals_sql.MERGE_EDGE_ARRIVALS),
    "stream_degrees": (arrivals.stream_degrees, arrivals_sql.STREAM_DEGREES),
    "stream_hourly_arrivals": (arrivals.stream_hourly_arrivals, arrivals_sql.STREAM_HOURLY_ARRIVALS),
}

SETS = ["sf0.01", "odd"]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, table_set, name):
    root = os.path.join(data_root, table_set)
    fn, sql = CASES[name]
    got = _rows(fn(spark, root).collect())
    want = _rows(_duck(root, sql))
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
