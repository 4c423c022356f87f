"""Checks of solutions uploaded as text files; the uploads are made up for the tests."""

import os

from conftest import edges_of

from corrgraph.plans import solution_files as sf
from corrgraph.plans import records

UPLOADS = {
    "good": "1,7\r\n+2,7,remark\n3,9\n",
    "header": "vertex,cluster\n1,1\n2,2\n3,3\n",
    "twice": "1,1\n1,1\n2,2\n3,3\n",
    "short": "1,1\n2\n",
}


def test_the_job_judges_each_upload_alone(spark, scratch):
    edges_of(spark, "1-2 2-3 1-2").write.parquet(f"{scratch}/edges")
    for name, text in UPLOADS.items():
        os.makedirs(f"{scratch}/in/{name}")
        with open(f"{scratch}/in/{name}/part.csv", "w", newline="") as out:
            out.write(text)
    sf.main(["clustering", f"{scratch}/edges", f"{scratch}/in", f"{scratch}/out"])
    got = {r.upload_id: r for r in spark.read.parquet(f"{scratch}/out/verdicts").collect()}
    assert {k: r.failure for k, r in got.items()} == {
        "good": None, "header": "bad_line", "twice": "duplicate_vertex", "short": "bad_line",
    }
    assert (got["good"].valid, got["good"].n_clusters, got["good"].disagreements) == (True, 2, 0)
    bad = {(r.upload_id, r.line_no) for r in spark.read.parquet(f"{scratch}/out/bad_lines").collect()}
    assert bad == {("header", 1), ("short", 2)}


def test_uploaded_tables_and_accuracy(spark, data_root):
    root = f"{data_root}/sf0.001"
    for verify in (sf.verify_clustering_files, sf.verify_matching_files):
        rows = verify(spark, root).collect()
        assert any(r.valid for r in rows) and any(r.failure == "bad_line" for r in rows)
        assert all((r.n_bad_lines > 0) == (r.failure == "bad_line") for r in rows)
    rows = records.clustering_accuracy(spark, root).collect()
    assert rows and len({r.same_entity_pairs for r in rows}) == 1
    assert all(r.shared_pairs <= min(r.same_cluster_pairs, r.same_entity_pairs) for r in rows)
