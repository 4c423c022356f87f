"""Edge-line judging, lenient parsing, text output order and round trips."""

from __future__ import annotations

import os

from corrgraph.sources import edge_files as ef
from corrgraph.sources.text import numbered_lines, read_clustering, write_clustering

# Made-up upload lines for the tests, including deliberately malformed ones.
LINES = [
    ("a.csv", 1, "2,1\r"),
    ("a.csv", 2, "1,3"),
    ("b.csv", 1, "1,2,9"),
    ("c.csv", 1, "src,dst"),
    ("c.csv", 2, "1"),
    ("d.csv", 1, "1;2"),
    ("d.csv", 2, ""),
    ("e.csv", 1, "+1,-2"),
    ("e.csv", 2, "１２,7"),
    ("e.csv", 3, "5,6,,"),
    ("f.csv", 1, "9223372036854775808,1"),
    ("f.csv", 2, " 1,2"),
    ("g.csv", 1, "\r"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


def test_reasons(spark):
    got = {(r["file"], r["line_no"]): r["reason"] for r in ef.judged_lines(lines(spark)).collect()}
    assert got[("a.csv", 1)] is None and got[("a.csv", 2)] is None
    assert got[("b.csv", 1)] == "field_count"
    assert got[("c.csv", 1)] == "bad_number"
    assert got[("c.csv", 2)] == "field_count"
    assert got[("d.csv", 1)] == "field_count"
    assert got[("d.csv", 2)] == "blank"
    assert got[("e.csv", 1)] is None and got[("e.csv", 2)] is None and got[("e.csv", 3)] is None
    assert got[("f.csv", 1)] == "bad_number" and got[("f.csv", 2)] == "bad_number"
    assert got[("g.csv", 1)] == "blank"


def test_verdicts_and_accepted_edges(spark):
    judged = ef.judged_lines(lines(spark))
    v = {r["file"]: tuple(r)[1:] for r in ef.file_verdicts(judged).collect()}
    assert v["a.csv"] == (2, 2, True, None, None)
    assert v["c.csv"] == (2, 0, False, 1, "bad_number")
    assert v["d.csv"] == (2, 0, False, 1, "field_count")
    acc = sorted(tuple(r) for r in ef.accepted_edges(judged).collect())
    assert acc == [
        ("a.csv", 1, 1, 2), ("a.csv", 2, 1, 3),
        ("e.csv", 1, -2, 1), ("e.csv", 2, 7, 12), ("e.csv", 3, 5, 6),
    ]


def test_lenient_reading(spark):
    got = sorted(tuple(r) for r in ef.lenient_edges(lines(spark)).collect())
    assert ("a.csv", 1, 1, 2) in got
    assert ("b.csv", 1, 1, 2) in got
    assert all(r[0] not in ("c.csv", "d.csv", "g.csv") for r in got)


def test_text_files_read_with_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "up")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "wb") as fh:
        fh.write(b"2,1\r\n1,3\r\n")
    got = sorted((r["line_no"], r["line"]) for r in ef.read_text_lines(spark, folder).collect())
    assert got == [(1, "2,1\r"), (2, "1,3\r")]
    edges = sorted((r["src"], r["dst"]) for r in ef.accepted_edges(ef.judged_lines(ef.read_text_lines(spark, folder))).collect())
    assert edges == [(1, 2), (1, 3)]


def test_large_text_files_are_split_and_numbered_through(spark, scratch):
    folder = os.path.join(scratch, "large")
    os.makedirs(folder)
    texts = {"a.csv": [f"{n},{n + 1}" for n in range(3000)], "b.csv": ["", "7,8", "", "9,1"], "empty.csv": []}
    for name, rows in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(f"{row}\n" for row in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = ef.read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, rows in texts.items():
        mine = sorted((r["line_no"], r["line"]) for r in got if r["file"].endswith("/" + name))
        assert mine == list(enumerate(rows, 1))


def test_part_files_hold_the_lines_in_order(spark, scratch):
    a = spark.range(5000).selectExpr("id as vertex", "id % 7 as cluster").repartition(5)
    out = os.path.join(scratch, "parts")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clustering(a, out, single_file=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) > 1
    found = [row for part in parts for row in open(os.path.join(out, part)).read().splitlines()]
    assert found == sorted(f"{v},{v % 7}" for v in range(5000))


def test_clustering_written_sorted_as_text(spark, scratch):
    a = spark.createDataFrame([(1, 5), (2, 5), (10, 7), (-3, 1)], "vertex long, cluster long")
    out = os.path.join(scratch, "c")
    write_clustering(a, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.read().splitlines() == ["-3,1", "1,5", "10,7", "2,5"]
    back = sorted(tuple(r) for r in read_clustering(spark, out).collect())
    assert back == sorted(tuple(r) for r in a.collect())


def test_line_numbers_do_not_need_shared_shuffles(spark):
    rows = [(k, f"{v:04d}") for k in (1, 2) for v in range(500)]
    df = spark.createDataFrame(rows, "k long, line string").repartition(7)
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = numbered_lines(df, ["k"]).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(tuple(r) for r in got) == [(k, v + 1, f"{v:04d}") for k in (1, 2) for v in range(500)]


def test_numbered_lines_within_keys(spark):
    rows = [(k, f"{v},{v % 3}") for k in (1, 2) for v in range(30)]
    df = spark.createDataFrame(rows, "k long, line string").repartition(7)
    got = numbered_lines(df, ["k"]).collect()
    for k in (1, 2):
        mine = sorted((r["line_no"], r["line"]) for r in got if r["k"] == k)
        assert [n for n, _ in mine] == list(range(1, 31))
        assert [t for _, t in mine] == sorted(t for kk, t in rows if kk == k)
