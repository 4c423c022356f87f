"""Exact duplicates by naming blocks: equal texts, and only those, end with one name.

A text is cut into blocks of a fixed number of bytes. All blocks at one place
are sorted into groups of equal content, and each group gets an integer name,
the smallest ``doc_id`` that has the block there. Pairs of neighbouring names are
named in the same way until each text has a single name. A name stands for its
content without collisions, and no step compares whole texts.

The blocks themselves are shuffled once, with equal ones combined beforehand.
Names travel back to the documents by a 64-bit key of the block. Where two
different blocks share a key, their documents fetch the name by the content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.storage import saved

DOC = ["id", "text_hash", "blocks"]


def _documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, id, text_hash, data)``: ``id`` is never null, ``text_hash`` tells apart texts under one id."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(2**63))).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        text.cast("binary").alias("data"),
    )


def _first_names(docs: DataFrame, block_bytes: int, key: Callable[[Column], Column]) -> DataFrame:
    """Names of the blocks: ``(id, text_hash, blocks, pos, name)``; an empty text has one empty block."""
    last = F.expr(f"greatest(octet_length(data) - 1, 0) div {block_bytes}").cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("data", i * block_bytes + 1, F.lit(block_bytes)))
    blocks = (
        _documents(docs)
        .select("id", "text_hash", (last + 1).alias("blocks"), cut.alias("cut"))
        .select(*DOC, F.posexplode("cut").alias("pos", "block"))
        .withColumn("key", key(F.col("block")))
    )

    named = blocks.groupBy("pos", "key", "block").agg(F.min("id").alias("name"))
    keys = saved(named.groupBy("pos", "key").agg(F.min("name").alias("name"), F.count("*").alias("contents")))
    clear, shared = keys.where("contents = 1"), keys.where("contents > 1")
    names = blocks.join(clear, ["pos", "key"]).select(*DOC, "pos", "name")
    if shared.isEmpty():
        return names
    unclear = blocks.join(shared, ["pos", "key"], "left_semi")
    by_content = unclear.groupBy("pos", "key", "block").agg(F.min("id").alias("name"))
    return names.unionByName(unclear.join(by_content, ["pos", "key", "block"]).select(*DOC, "pos", "name"))


def text_names(docs: DataFrame, block_bytes: int = 4096, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One name for each text: ``(id, text_hash, blocks, name)``; equal texts agree in ``blocks`` and ``name``."""
    level = saved(_first_names(docs, block_bytes, key))
    most = level.agg(F.max("blocks")).first()[0] or 1
    done = [level.where("blocks = 1")]
    for k in range(1, (most - 1).bit_length() + 1):
        halves = [F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1)]
        pairs = (
            level.where(F.col("blocks") > 2 ** (k - 1))
            .groupBy(*DOC, F.expr("pos div 2").alias("pos"))
            .agg(halves[0].alias("left"), F.coalesce(halves[1], F.lit(-1)).alias("right"), F.isnull(halves[1]).alias("odd"))
        )
        pair = ["pos", "left", "right", "odd"]
        named = saved(pairs.groupBy(*pair).agg(F.min("id").alias("name")))
        level = saved(pairs.join(named, pair).select(*DOC, "pos", "name"))
        done.append(level.where(F.col("blocks") <= 2**k))
    names = done[0]
    for part in done[1:]:
        names = names.unionByName(part)
    return names.select(*DOC, "name").distinct()


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Groups of equal texts: ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for each row of ``docs``.

    Of each group the row with the largest ``doc_id``, ``keep_id``, stays. A null text
    counts as empty. Rows that repeat a ``doc_id`` with the same text get the same
    verdict and all count in ``group_size``. A null ``doc_id`` is the smallest.
    """
    texts = _documents(docs).select("doc_id", "id", "text_hash", F.sha2("data", 256).alias("text_sha256"))
    rows = saved(texts.join(text_names(docs, block_bytes, key), ["id", "text_hash"]))
    same = ["blocks", "name", "text_hash"]
    groups = saved(rows.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return rows.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
