"""The corpus operators against plain Python, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corrgraph.llm import (
    exact_dedup, line_dedup, outliers, packing, passages, piece_codec, simhash, token_counts, toxicity, web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    """Ordinary texts, copies, a shared line and passage, and odd rows: null, empty, blank, very long, repeated."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = say(70), "A Line that many\tShare"
    texts = [say(rng.randint(1, 150)) for _ in range(40)]
    texts += [f"{say(30)} {passage} {say(20)}" for _ in range(6)]
    texts += [f"{say(8)}\n {line.upper()} \n{say(9)}\n" for _ in range(5)]
    texts += [texts[3], texts[3], texts[4] + "!", None, "", "", " \n\t ", "\n\n", "x", "你好 " * 30, say(20_000), "one\0two  three"]
    return {i * 3 - 20: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None][i % 5 == 0], ["a", "b", None][i % 3], 0, "r", "k") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(docs, empty, texts):
    key = lambda x: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    for r in out.collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("key", [F.xxhash64, lambda block: F.octet_length(block).cast("long")])
def test_equal_texts_share_a_name_even_where_block_keys_collide(docs, texts, key):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    for r in exact_dedup.exact_duplicates(docs, block_bytes=100, key=key).collect():
        text = texts[r.doc_id] or ""
        same = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_empty_tables_in_exact_duplicates(spark, empty):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows).collect())
    assert got == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (1, 1, 1, True): 1, (None, None, 1, True): 1}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def smallest_linked(values, linked):
    """The smallest id that links lead to, by plain search."""
    out = {}
    for i in sorted(values):
        if i not in out:
            todo, out[i] = [i], i
            while todo:
                a = todo.pop()
                for b in values:
                    if b not in out and linked(values[a], values[b]):
                        out[b] = i
                        todo.append(b)
    return out


def test_near_duplicates(docs, empty, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    want = smallest_linked({i: r.fp % 2**64 for i, r in got.items()}, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == want
    blank = [i for i, t in texts.items() if not (t or "").split()]
    assert {got[i].fp for i in blank} == {0}
    kept = {r.doc_id for r in simhash.keep_one(docs).collect()}
    assert kept == set(want.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_one_document_of_each_class_stays_even_without_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")  # made-up texts that have no words in common
    rows = [(None, a), (7, b), (None, b), (None, c), (None, c), (3, d), (9, d)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    kept = simhash.keep_one(docs)
    assert kept.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (7, b), (None, c), (3, d)])
    unnamed = simhash.keep_one(docs.where("doc_id is null"))
    assert Counter(map(tuple, unnamed.collect())) == Counter([(None, a), (None, b), (None, c)])


def test_full_subtrees_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(1)
    fps = []
    for _ in range(4):
        base = rng.getrandbits(64)
        for _ in range(40):
            fps.append(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}))
    rows = spark.createDataFrame([(i, f - 2**64 if f >= 2**63 else f) for i, f in enumerate(fps)], "doc_id long, fp long")
    monkeypatch.setattr(simhash, "FULL_SUBTREE", 30)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, n: docs)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()}
    assert got == smallest_linked(dict(enumerate(fps)), lambda a, b: (a ^ b).bit_count() <= 2)


def test_shared_passages(docs, empty, texts):
    windows, words = defaultdict(set), {i: (t or "").encode().split() for i, t in texts.items()}
    for i, w in words.items():
        for a in range(len(w) - 49):
            windows[tuple(w[a : a + 50])].add(i)
    shared = {i: set() for i in words}
    for i, w in words.items():
        for a in range(len(w) - 49):
            if len(windows[tuple(w[a : a + 50])]) > 1:
                shared[i] |= set(range(a, a + 50))
    got = {i: set() for i in words}
    for r in passages.repeated_passages(docs).collect():
        got[r.doc_id] |= set(range(r.start, r.stop))
    assert got == shared and any(shared.values())
    left = passages.drop_repeated_passages(docs)
    assert left.columns == docs.columns and left.count() == len(texts)
    assert passages.repeated_passages(left).count() == 0
    assert passages.repeated_passages(empty).count() == 0


@pytest.mark.parametrize("partitions", [1, 40])
def test_passages_whose_variants_meet(spark, partitions):
    """Texts spliced from the same pieces agree to the left with some documents and to the right with others."""
    rng = random.Random(3)
    pieces = [[f"w{rng.randrange(10**6)}" for _ in range(rng.choice([12, 26, 30, 45]))] for _ in range(9)]
    words = {i: sum(rng.choices(pieces, k=rng.randint(2, 6)), []) for i in rng.sample(range(1000), 120)}
    windows = defaultdict(set)
    for i, w in words.items():
        for a in range(len(w) - 49):
            windows[tuple(w[a : a + 50])].add(i)
    shared, repeated = ({i: set() for i in words} for _ in range(2))
    for i, w in words.items():
        for a in range(len(w) - 49):
            holders = windows[tuple(w[a : a + 50])]
            shared[i] |= set(range(a, a + 50)) if len(holders) > 1 else set()
            repeated[i] |= set(range(a, a + 50)) if min(holders) < i else set()
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "doc_id long, text string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = passages.repeated_passages(docs).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got, gone = ({i: set() for i in words} for _ in range(2))
    for r in found:
        got[r.doc_id] |= set(range(r.start, r.stop))
        gone[r.doc_id] |= set(range(r.start, r.stop)) if r.repeated else set()
    assert got == shared
    assert gone == repeated


def test_passages_that_differ_in_one_word_are_not_shared(spark):
    """Made-up notices that are equal but for one word each, so that no 50 words in a row are shared."""
    head, tail = " ".join(f"head{i}" for i in range(45)), " ".join(f"tail{i}" for i in range(10))
    docs = spark.range(20_000).selectExpr("id as doc_id", f"concat('{head} name', id, ' {tail}') as text")
    assert passages.repeated_passages(docs).count() == 0


def test_cutting_words_keeps_the_rest_as_it_was():
    assert passages.without_words(" a  b\nc d ", [1], [3]) == " a  d "
    assert passages.without_words("a b c", [0, 1], [2, 3]) == ""


def test_packing(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(packing, "PART_TOKENS", 30_000)
    bpe = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    ids = {i: [*bpe.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packing.pack(docs).collect():
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id][r.start] = sequences[r.sequence_id][r.offset] = part
    for i, parts in pieces.items():
        assert sum((parts[s] for s in sorted(parts)), []) == ids[i]
    for parts in sequences.values():
        ends = np.cumsum([0] + [len(parts[o]) for o in sorted(parts)])
        assert ends[:-1].tolist() == sorted(parts) and int(ends[-1]).bit_count() == 1 and ends[-1] <= 1024
    assert len(pieces) == len(texts) and packing.pack(empty).count() == 0


def test_windows_keep_the_mixture():
    queues = {"a": [(i, 700) for i in range(60)], "b": [(100 + i, 300) for i in range(47)]}
    total = {s: sum(n for _, n in q) for s, q in queues.items()}
    shares = {s: n / sum(total.values()) for s, n in total.items()}
    sent = Counter()
    for document, _, n, sequence, _ in packing.fill_windows(queues, shares, {}, 1024):
        sent["b" if document >= 100 else "a"] += n
        if sequence % 10 == 9:
            assert abs(sent["b"] - shares["b"] * sum(sent.values())) < 1024


def test_piece_codec_equals_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    for r in piece_codec.decode_texts(piece_codec.encode_texts(docs)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.text == library.decode(ids)
    rng, codec = random.Random(3), piece_codec.piece_codec()
    for _ in range(3000):
        text = "".join(rng.choice("   \n\0▁abcdetinghoé1'好🙂") for _ in range(rng.randint(0, 25)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_piece_counts_equal_greedy_matching(docs, texts):
    pieces = [b" a", b" ab", b"b", b"bc", b"bcd", b"c", b"d", b"dab", b"a", b" "]
    counter, rng = token_counts.PieceCounter(pieces), random.Random(4)
    for _ in range(2000):
        word = bytes(rng.choice(b"abcd") for _ in range(rng.randint(1, 12)))
        left, n = b" " + word, 0
        while left:
            left, n = left[max(len(p) for p in pieces if left.startswith(p)) :], n + 1
        assert counter.count(word) == n
    assert counter.count(b"axb") == 1
    got = {r.doc_id: r for r in token_counts.count_pieces(docs).collect()}
    assert all(got[i].n_words == len((t or "").encode().split()) for i, t in texts.items())


def test_quality_rejects_what_is_unlike_its_source(spark, empty):
    rng = random.Random(6)
    say = lambda n, mark="": " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) + mark for _ in range(n))
    rows = [(i, say(rng.randint(30, 300)), "en", "s") for i in range(400)]
    rows += [(1000 + i, say(100, "$$"), "en", "s") for i in range(8)] + [(2000, None, None, None), (2001, "short", "en", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge(table).collect()}
    assert {i for i, r in got.items() if r.kept} == set(range(400))
    assert {i for i, r in got.items() if r.base_failed} == {2000, 2001}
    assert outliers.judge(empty).count() == 0
    assert outliers.chi2_quantile(0.95, 5) == pytest.approx(11.0705, abs=1e-3)


def test_quality_rejects_texts_of_mostly_repeated_lines(spark):
    rng = random.Random(8)  # the texts are made up; in the last, two lines of three repeat an earlier one
    say = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(n))
    rows = [(i, say(rng.randint(30, 300)), "en", "s") for i in range(400)]
    rows.append((1000, "\n".join(f"{say(12)}\nab\ncdefg\nfgabc" for _ in range(10)), "en", "s"))
    got = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got[1000].base_failed and {i for i, r in got.items() if r.kept} == set(range(400))


def test_toxicity_learns_telling_words(spark, empty):
    rng = random.Random(7)
    say = lambda n: [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(n)]
    rows = []
    for i in range(600):  # "vile" stands in for insults in these made-up texts
        words, toxic = say(rng.randint(5, 60)), int(i % 4 == 0)
        rows.append((i, " ".join([*words[:3], "Vile,", *words[3:]] if toxic else words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, model).collect())
    nothing = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score(odd, nothing).collect()] == [0.5, 0.5]


def test_archives_give_back_every_page(spark, scratch):
    big, other = "<p>é</p>" * 200, "<b>" + "x" * 2000
    rows = [(1, "http://a.example/é?x=1", big), (2, None, big), (9, "http://b.example/\r\n", big), (4, "u", other), (5, "", None), (6, "v", "tiny"), (7, "w", "tiny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(pages, f"{scratch}/archives")
    got = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    for i, url, html in rows:
        r, payload = got[i], (html or "").encode()
        revisit = i in (1, 2)
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0))).count() == 0
