"""Rows whose ids repeat or are missing keep their own verdicts; all texts are made up."""

import hashlib
from collections import Counter

import corpus_pipeline
from corrgraph.llm import byte_tokens, passages, piece_codec, simhash, web_archive


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_a_passage_leaves_only_the_text_that_repeats_it(spark):
    rows = [(1, words("a")), (2, f"{words('a')} end"), (2, words("b")), (2, words("b")), (None, words("a")), (3, None), (1, "short")]
    left = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([rows[0], (2, "end"), *rows[2:]])


def test_rows_without_ids_link_no_other_documents(spark):
    rows = [(5, words("a")), (7, words("b")), (None, words("a")), (None, words("b")), (None, words("c"))]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(5, 5), (7, 7), (None, 5), (None, 7), (None, None)])


def test_archives_keep_the_payloads_of_pages_with_one_id(spark):
    big = "x" * 2000
    rows = [(1, "u", big), (1, "v", "small"), (2, "w", big), (None, "n", big), (None, "m", None)]
    archives = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = Counter((r.page_id, r.url, r.record_type, r.refers_to, r.payload_digest, r.payload and bytes(r.payload)) for r in web_archive.read_archives(archives).collect())
    digest = lambda x: hashlib.sha1(x.encode()).hexdigest()
    whole = lambda i, url, x: (i, url, "response", None, digest(x), x.encode())
    assert found == Counter([(1, "u", "revisit", 2, digest(big), None), whole(1, "v", "small"), whole(2, "w", big), whole(None, "n", big), whole(None, "m", "")])


def test_only_the_toxic_row_of_an_id_is_dropped(spark, scratch):
    """"vile" stands in for insults."""
    texts = [(i, f"{words('w', 5 + i % 7)} {'vile' if i % 4 == 0 else 'fine'}", int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, t) for i, _, t in texts], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(1, "so vile"), (1, "so fine"), (None, "as vile"), (None, "as fine"), (2, None)]
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([rows[1], rows[3], rows[4]])


def test_long_texts_without_spaces_are_not_kept_in_memory():
    for tokens in (byte_tokens.byte_tokens(), piece_codec.piece_codec()):
        held, text = len(tokens), "好" * 500
        first = tokens.ids(text) if hasattr(tokens, "ids") else tokens.encode(text)
        assert first == (tokens.ids(text) if hasattr(tokens, "ids") else tokens.encode(text)) and len(tokens) == held
