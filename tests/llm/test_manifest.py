"""Merkle manifests against a plain recursive version, on small made-up tables."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corrgraph.llm import manifest as m

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, path string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root of a list of hashes, and each one's siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [(nodes[i : i + 2], members[i : i + 2]) for i in range(0, len(nodes), 2)]
        for hashes, below in pairs:
            for side, leaves in enumerate(below):
                for i in leaves:
                    proofs[i] += hashes[:side] + hashes[side + 1 :]
        nodes, members = [sha(*h) for h, _ in pairs], [sum(b, []) for _, b in pairs]
    return nodes[0], proofs


def plain(rows):
    """``(doc_id, leaf, subroot, root, siblings)`` of each row."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, sha(*map(field, (r[0], r[3], r[2], r[4], r[1]))), r[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([x[2] for x in sorted(groups[g])]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    return Counter(
        (x[3], x[2], trees[g][0], root, "".join(trees[g][1][i] + above[k]))
        for k, g in enumerate(order) for i, x in enumerate(sorted(groups[g]))
    )


def rows_of(sizes):
    rng = random.Random(2)
    rows = [(rng.randrange(10**6), f"é{i}\0 ü", g, rng.choice(["a", None]), i, "n", "p") for g, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        rows_of({"en": 1}),
        rows_of({"en": 5, "": 1, None: 3, "é": 64, "z": 65}),
        rows_of({"en": 4200, "fr": 129}),
        [(1, "a", "en", "s", 1, "n", "p")] * 3 + [(None, None, None, None, None, None, None), (None, "", "en", "", 0, "", ""), (1, "b", "en", "s", 1, "n", "p")],
    ],
)
def test_manifest_equals_the_recursive_one(spark, rows):
    out = m.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3)).select("doc_id", "leaf", "subroot", "root", m.siblings(F.col("path")).alias("s"), m.folded(F.col("leaf"), F.col("path")).alias("f"))
    got = out.collect()
    assert Counter(tuple(r)[:5] for r in got) == plain(rows)
    assert all(r.f == r.root for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(rows_of({"en": 9, "fr": 2}), SCHEMA)
    changed = m.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text"))
    out = m.manifest(docs, keep={"leaf_now": changed}).select("root", m.folded(F.col("leaf_now"), F.col("path")).alias("f")).collect()
    assert len(out) == 11 and all(r.f != r.root for r in out)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert m.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
