"""The n-gram join against a comparison of all pairs, on made-up texts."""

import random

import pytest

from corrgraph.llm import ngram_join

SCHEMA = "doc_id long, text string, id string, n string, gram string, root string"


def gram_set(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def made_up():
    """Texts in several wordings each, copies, short and very long ones, and some without words."""
    rng = random.Random(9)
    say = lambda n: [rng.choice("abcdefghijkl") * rng.randint(1, 9) for _ in range(n)]
    texts = [None, "", " \n", "One", "one", "one two", "One\ttwo", "ÀÉ b", "àé b"]
    for n in [3, 8, 10, 11, 12, 15, 30, 60, 60, 100, 400, 5000]:
        base = say(n)
        for _ in range(14 if n < 1000 else 3):
            words = list(base)
            for _ in range(rng.randint(0, 1 + n // 50)):
                words[rng.randrange(len(words))] = rng.choice(["new", "words", "Here"])
            texts.append(" ".join(words[rng.randint(0, 1) :]))
    ids = rng.sample(range(-500, 5000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize("n, percent, rounds", [(3, 90, 3), (5, 80, 0)])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, n, percent, rounds):
    monkeypatch.setattr(ngram_join, "HUB_ROUNDS", rounds)
    texts = made_up()
    sets = {i: gram_set(t, n) for i, t in texts.items()}
    low = {}
    for i in sorted(sets):
        if i not in low:
            todo, low[i] = [i], i
            while todo:
                a = sets[todo.pop()]
                for j, b in sets.items():
                    if j not in low and 100 * len(a & b) >= percent * len(a | b) > 0:
                        low[j] = i
                        todo.append(j)
    docs = spark.createDataFrame([(i, t, "i", "n", "g", "r") for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in texts}
    assert len(set(low.values())) < len(texts) - 40


def test_rows_without_ids_and_empty_tables(spark):
    text, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(40))
    rows = [(None, text), (7, text + " end"), (None, other), (None, None), (7, other), (5, "x")]
    got = sorted(map(str, map(tuple, ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())))
    assert got == sorted(map(str, [(None, 36, 7), (7, 37, 7), (None, 36, 7), (None, 0, None), (7, 36, 7), (5, 1, 5)]))
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_are_linked_where_nothing_else_is_similar(spark):
    rows = [(4, "one two"), (3, "ONE two"), (9, " ".join(f"w{i}" for i in range(50))), (8, " ".join(f"w{i}" for i in range(50))), (1, "")]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == {4: 3, 3: 3, 9: 8, 8: 8, 1: 1}


def test_near_copies_meet_few_times(spark, monkeypatch):
    """Made-up texts that differ in two words each: all pairs are compared, but not at every n-gram they share."""
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join([*base[:k], f"x{k}", *base[k + 1 : 200 + k], f"y{k}", *base[201 + k :]]) for k in range(0, 160, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met, meetings = [], ngram_join._meetings
    monkeypatch.setattr(ngram_join, "_meetings", lambda *args, **more: met.append(meetings(*args, **more)) or met[-1])
    monkeypatch.setattr(ngram_join, "HUB_ROUNDS", 0)
    assert {r.component_id for r in ngram_join.similar_documents(docs, 3, 90).collect()} == {0}
    pairs = len(texts) * (len(texts) - 1) // 2
    assert met[0].distinct().count() == pairs
    assert met[0].count() < 5 * pairs
