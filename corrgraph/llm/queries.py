"""The corpus operators over a folder of tables: ``documents``, ``pages`` and ``labels``.

Every function takes a session and the folder, works on the whole table and
returns one row for each document or page unless it says otherwise. Where an operator
returns texts or token ids, these reports carry their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.llm import (
    exact_dedup, line_dedup, ngram_join, outliers, packing, passages, piece_codec, simhash, token_counts, toxicity, web_archive,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its class of near duplicates."""
    classes = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The size of each document's set of three-word shingles, and the smallest id among those that share 90 % of them."""
    return ngram_join.similar_documents(_table(spark, root, "documents"), words_each=3, percent=90)


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because an earlier document has them, and a digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, one row for each piece."""
    pieces = packing.pack(_table(spark, root, "documents"), window=1024)
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of identical texts that each document belongs to, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: its record's type, payload size and digest."""
    archives = web_archive.write_archives(_table(spark, root, "pages"), min_revisit_bytes=1000)
    records = web_archive.read_archives(archives)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts.count_pieces(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document, and whether it is usual for its language and source."""
    judged = outliers.judge(_table(spark, root, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of 50 words or more that several documents hold, and which of them are repeats."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    coded = piece_codec.decode_texts(piece_codec.encode_texts(_table(spark, root, "documents")))
    return coded.select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str):
    """The toxicity model of the labelled documents that aren't held out."""
    labels = _table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the labels of held-out documents."""
    scores = toxicity.score(_table(spark, root, "documents"), toxicity_model(spark, root))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
