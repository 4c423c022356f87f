"""Removal of lines that several documents share, decided on line hashes alone.

Only 128-bit hashes of the lines are shuffled. They are range-partitioned and
sorted by document and position, so that a window streams over the occurrences
of a line and sees its first document first. The verdicts come back as one
small bitmap per document, and the texts are touched once, to apply it.

A line may occur in a third of all documents. Its occurrences are therefore
dealt over ``buckets`` groups of documents: whatever isn't first in its own group
goes at once, and only the groups' firsts, at most ``buckets`` documents, meet.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    folded = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(folded)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, buckets: int = 1024) -> DataFrame:
    """Which lines stay: ``(doc_id, text_hash, kept_bits)`` for documents that lose any.

    ``kept_bits`` maps ``position div 64`` to 64 bits, one for each line, 1 for a line
    that stays. Runs of 64 lines that all stay are left out. A line goes if its key
    has at least ``min_chars`` characters and a smaller ``doc_id`` holds the key too;
    repeats inside that first document stay. A null ``doc_id`` counts as the smallest.
    Rows that repeat a ``doc_id`` are one document and are told apart by ``text_hash``.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
    lines = (
        texts.select("doc_id", "text_hash", F.posexplode("lines").alias("pos", "line"))
        .where(F.length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_chars)
        .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
        .select(
            "doc_id", "text_hash", "pos",
            F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.hash("doc_id"), F.lit(buckets)).alias("bucket"),
        )
    )
    in_bucket = Window.partitionBy("h1", "h2", "bucket").orderBy("doc_id", "pos")
    late_in_bucket = ~F.first("doc_id").over(in_bucket).eqNullSafe(F.col("doc_id"))
    dealt = lines.repartitionByRange("h1", "h2", "bucket").withColumn("late", late_in_bucket)
    # lines already found late keep to their bucket; the firsts of all buckets share group -1
    group = F.when(F.col("late"), F.col("bucket")).otherwise(-1)
    firsts = Window.partitionBy("h1", "h2", "group").orderBy("doc_id", "pos")
    late = F.col("late") | ~F.first("doc_id").over(firsts).eqNullSafe(F.col("doc_id"))
    dropped = dealt.withColumn("group", group).withColumn("late", late).where("late")
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("kept_bits"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, plus ``n_lines`` and ``n_dropped``.

    All other columns pass through; ``n_lines`` (before dropping) and ``n_dropped`` replace
    columns of those names. A null or empty text is one empty line and comes back
    empty, as does a text that loses every line. An empty table gives an empty table.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    bitmaps = keep_bitmaps(docs, min_chars).toDF("at_id", "at_hash", "kept_bits").hint("shuffle_hash")
    same = F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_hash") == F.col("at_hash"))
    lines = _lines(F.col("text"))

    def stays(_: Column, i: Column) -> Column:
        bits = F.element_at("kept_bits", F.floor(i / 64))
        return bits.isNull() | (F.call_function("getbit", bits, (i % 64).cast("int")) == 1)

    none_gone = F.col("kept_bits").isNull()
    text = F.when(none_gone, F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    gone = F.aggregate(F.map_values("kept_bits"), F.lit(0), lambda n, bits: n + 64 - F.bit_count(bits))
    done = rows.join(bitmaps, same, "left").select(
        "row", text.alias("kept_text"), F.size(lines).cast("long").alias("lines"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("gone"),
    )
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    out = done.select(*others, F.col("kept_text").alias("text"), F.col("lines").alias("n_lines"), F.col("gone").alias("n_dropped"))
    return out.select(*[c for c in docs.columns if c in out.columns and c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
