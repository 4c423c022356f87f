"""The job that picks its own strategy, the job on text edge files, and accuracy against true entities."""

from __future__ import annotations

import os

from corrgraph.operators.graph import canonical_edges
from corrgraph.operators.scoring import disagreements, entity_accuracy
from corrgraph.plans.clustering_job import accepted_text_edges, cluster_edges, config_for, main
from corrgraph.sources.text import read_clustering

STAR = [(0, i) for i in range(1, 9)] + [(1, 2), (2, 3), (1, 3), (11, 12), (12, 13), (11, 13)]


def test_strategy_follows_skew_then_size(spark):
    e = spark.createDataFrame(STAR, "src long, dst long")
    name, cfg = config_for(e, hub_limit=5)
    assert (name, cfg.start, cfg.rule, cfg.max_sweeps, cfg.max_degree) == ("heavy_tail", "stratified_pivot", "hub", 3, 5)
    assert config_for(e)[0] == "sparse" and config_for(e)[1].max_sweeps == 2
    assert config_for(e, sparse_edges=10)[0] == "default" and config_for(e, sparse_edges=10)[1].max_sweeps == 3


def test_heavy_tail_job_keeps_the_cheapest_start_and_its_hub(spark, scratch):
    e = spark.createDataFrame(STAR, "src long, dst long")
    report = cluster_edges(spark, e, os.path.join(scratch, "job"), config_for(e, hub_limit=5)[1])
    assert report.trace[0]["disagreements"] == min(s["disagreements"] for s in report.start_costs)
    assert report.disagreements <= report.trace[0]["disagreements"]
    found = report.assignment
    assert found.count() == found.select("vertex").distinct().count() == 12
    one = found.selectExpr("1 as run", "vertex", "cluster")
    assert disagreements(canonical_edges(e), one, ["run"]).first()["disagreements"] == report.disagreements


def test_submitted_job_on_text_files_reports_rejects(spark, scratch, capsys):
    # made-up uploads: the second has a malformed line and adds nothing
    for name, text in {"good.txt": "1,2\n2,3\n+3,1\n7,6\n", "bad.txt": "8,9\n8;10\n"}.items():
        os.makedirs(f"{scratch}/in", exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
    main([f"{scratch}/in", f"{scratch}/out", "--text", "--variant", "auto"])
    said = capsys.readouterr().out
    assert "bad.txt: line 2" in said and "strategy sparse" in said and "disagreements 0" in said
    assert {r["vertex"] for r in read_clustering(spark, f"{scratch}/out/clustering").collect()} == {1, 2, 3, 6, 7}


def test_no_accepted_file_gives_an_empty_clustering(spark, scratch):
    lines = spark.createDataFrame([("a", 1, "x")], "file string, line_no long, line string")
    edges, _ = accepted_text_edges(lines)
    assert cluster_edges(spark, edges, os.path.join(scratch, "none")).assignment.count() == 0


def test_accuracy_counts_pairs_of_known_records(spark):
    found = spark.createDataFrame([("m", 1, 1), ("m", 2, 1), ("m", 3, 1), ("m", 4, 4)], "method string, vertex long, cluster long")
    entities = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 5), (9, 5)], "record_id long, entity_id long")
    row = entity_accuracy(found, entities, ["method"], found.select("method").distinct()).first()
    assert tuple(row) == ("m", 1, 3, 1, 1.0, 1 / 3)
