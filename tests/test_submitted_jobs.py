"""Jobs started by their entry points, and clustering jobs that stop half-way."""

from __future__ import annotations

import os
import random

import pytest

from conftest import edges_of
from corrgraph.operators.matching import greedy_matching
from corrgraph.plans import matching_job
from corrgraph.plans.clustering_job import cluster_edges


def only_file(folder: str) -> list[str]:
    (part,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, part)) as fh:
        return fh.read().splitlines()


def test_matching_job_on_text_files(spark, scratch, capsys):
    uploads, out = os.path.join(scratch, "edges"), os.path.join(scratch, "out")
    os.makedirs(uploads)
    for name, text in {"good.csv": "1,2\n3,2\n3,4\n10,4\n10,11\n", "bad.csv": "20,21\n22;23\n"}.items():
        with open(os.path.join(uploads, name), "w") as fh:
            fh.write(text)
    matching_job.main([uploads, out, "--text"])
    expected = greedy_matching(edges_of(spark, "1-2 2-3 3-4 4-10 10-11")).collect()
    assert only_file(os.path.join(out, "matching")) == sorted(f"{r['src']},{r['dst']}" for r in expected)
    said = capsys.readouterr().out
    assert "bad.csv: line 2" in said and f"{len(expected)} pairs" in said
    with pytest.raises(Exception, match="(?i)exists"):
        matching_job.main([uploads, out, "--text"])


@pytest.fixture(scope="module")
def groups_with_noise(spark):
    rng = random.Random(5)
    inside = [(g * 6 + a, g * 6 + b) for g in range(10) for a in range(6) for b in range(a) if rng.random() < 0.8]
    noise = [(rng.randrange(60), rng.randrange(60)) for _ in range(25)]
    return spark.createDataFrame(inside + noise, "src long, dst long")


@pytest.fixture(scope="module")
def whole_run(spark, groups_with_noise, tmp_path_factory):
    return cluster_edges(spark, groups_with_noise, str(tmp_path_factory.mktemp("whole")))


class Stopped(Exception):
    pass
