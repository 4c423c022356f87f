"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that the
stage before it kept, and the folder of tables, and returns what it keeps of them, with the
columns of ``documents``. The last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.llm import line_dedup, packing, passages, queries, simhash, toxicity
from corrgraph.llm.storage import saved


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, each row by its own text, whether its id is missing or repeated.

    A model without any weight, as when there are no labels to train on, can't tell texts apart: all documents stay.
    """
    model = queries.toxicity_model(spark, sf_dir)
    if not len(model[0]):
        return docs
    row = F.xxhash64("doc_id", "text")
    scores = toxicity.score(docs.select(row.alias("doc_id"), "text"), model)
    toxic = saved(scores.where("score >= 0.5").select(F.col("doc_id").alias("toxic_row")).distinct())
    return docs.join(toxic, row == F.col("toxic_row"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document has."""
    return _with_lengths(line_dedup.drop_repeated_lines(docs).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops passages of 50 words or more that an earlier document has."""
    return _with_lengths(passages.drop_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1,024 with an even mixture of sources."""
    return packing.pack(docs, window=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents`` of ``sf_dir``, each written to shared storage before the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
