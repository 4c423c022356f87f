"""Passages that documents share, found with a sparse suffix array.

Only some suffixes are kept: those at minimisers, places chosen by what the text
says there. Of any ``WINDOW`` neighbouring places the one whose next ``CORE`` words
have the smallest hash is kept, so two copies of a passage of ``PASSAGE`` words keep a
suffix at the same word. First the hashes of these cores alone are sorted, to find the
places whose core several documents hold. Only there a suffix also gets the names of all
passages around its core: 64-bit hashes over every word of each.

The suffixes are range-partitioned and sorted, so that copies become neighbours. Those
with one core are compared by the names of their passages. A
passage in very many documents may fill several partitions. Each then names the passages
at its ends once, for the smallest document that holds them, and equal names meet in a
last, small step.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corrgraph.llm.batches import text_slices
from corrgraph.llm.storage import saved
from corrgraph.llm.words import mix, span_hashes, words_of
from corrgraph.sources.text import number_blocks

PASSAGE, WINDOW = 50, 26
CORE, REACH = PASSAGE - WINDOW + 1, WINDOW - 1
PLACE = "core long, doc_id long, word long"
SUFFIX = "core long, names binary, doc_id long, word long"
SPAN = "doc_id long, start long, stop long, first_doc_id long, passage long"


def _over_window(pick: Callable, x: np.ndarray) -> np.ndarray:
    """``pick`` over ``x[i:i + WINDOW]`` for each i; short at the end of ``x``."""
    out, span = x.copy(), 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        out[:-step] = pick(out[:-step], out[step:])
        span += step
    return out


def places(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, word, core)`` of the suffixes kept of some texts."""
    words = words_of(raw, offsets, fold_case=False)
    n = len(words.hashes)
    if n < PASSAGE:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    left = words.first[text + 1] - np.arange(n)  # words to the text's end
    at = np.arange(n)
    core = span_hashes(words.hashes, at, np.minimum(at + CORE, n))
    order = np.where(left >= CORE, mix(core), np.uint64(2**64 - 1))
    least = np.where(left >= PASSAGE, _over_window(np.minimum, order), np.uint64(0))
    at = np.flatnonzero((left >= CORE) & (order == _over_window(np.maximum, least[::-1])[::-1]))
    return text[at], at - words.first[text[at]], core[at]


def passage_names(raw: np.ndarray, offsets: np.ndarray, text: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, word, core, names)`` of the suffixes at ``word`` of ``text``.

    ``names[:, a]`` is a hash over all words of the passage that ends ``a`` words after the core, 0 where the text is too short.
    """
    words = words_of(raw, offsets, fold_case=False)
    inside = words.first[text] + word + CORE <= words.first[text + 1]
    text, word = text[inside], word[inside]
    at = words.first[text] + word
    core = span_hashes(words.hashes, at, at + CORE)
    start = at[:, None] - REACH + np.arange(REACH + 1)
    fits = (start >= words.first[text][:, None]) & (start + PASSAGE <= words.first[text + 1][:, None])
    names = np.zeros(start.shape, np.uint64)
    names[fits] = np.maximum(span_hashes(words.hashes, start[fits], start[fits] + PASSAGE), np.uint64(1))
    return text, word, core, names


def _place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, raw, offsets in text_slices(batch["text"]):
            text, word, core = places(raw, offsets)
            yield pa.record_batch(
                [pa.array(core.view(np.int64)), pa.array(ids[row + text], pa.int64()), pa.array(word)], ["core", "doc_id", "word"]
            )


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of one partition's sorted places whose core several documents hold.

    The first and the last core may go on in another partition, so their places stay too.
    """
    rows = pa.Table.from_batches(batches).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    core, ids = rows["core"].to_numpy(), rows["doc_id"].to_numpy()
    begins = np.concatenate([[True], core[1:] != core[:-1]])
    cores = np.flatnonzero(begins)
    shared = np.minimum.reduceat(ids, cores) < np.maximum.reduceat(ids, cores)
    shared[[0, -1]] = True
    yield from rows.select(["doc_id", "word"]).filter(pa.array(shared[np.cumsum(begins) - 1])).to_batches()


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, raw, offsets in text_slices(batch["text"]):
            lists = batch["words"].slice(row, len(offsets) - 1)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            text, word, core, names = passage_names(raw, offsets, text, lists.flatten().to_numpy(zero_copy_only=False))
            packed = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(8 * (REACH + 1)), len(text), [None, pa.py_buffer(np.ascontiguousarray(names))]
            )
            yield pa.record_batch(
                [pa.array(core.view(np.int64)), packed.cast(pa.binary()), pa.array(ids[row + text], pa.int64()), pa.array(word)],
                ["core", "names", "doc_id", "word"],
            )


def _rows_of(variant: np.ndarray, first_row: np.ndarray, n_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(item, row)`` for every row of the variant of each item."""
    n = n_rows[variant]
    item = np.repeat(np.arange(len(variant)), n)
    return item, first_row[variant][item] + np.arange(len(item)) - (np.cumsum(n) - n)[item]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the sorted suffixes of one partition that several documents hold.

    Neighbours with the same core and names are one variant. For every ``a``, the variants of a core whose passages
    ending ``a`` words after it have one name hold the same passage.
    Spans come with the smallest ``doc_id`` that holds them. The first and the last core may go on in
    another partition: their passages also come one by one, named by ``passage``, for the smallest ``doc_id``.
    """
    rows = pa.Table.from_batches(batches).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    n, core, ids, word = rows.num_rows, *(rows[c].to_numpy() for c in ("core", "doc_id", "word"))
    packed = rows["names"].chunk(0)
    names = np.frombuffer(packed.buffers()[2], np.uint64)[packed.offset * (REACH + 1) :][: n * (REACH + 1)].reshape(n, -1)

    begins = np.concatenate([[True], core[1:] != core[:-1]])
    cores = np.flatnonzero(begins)
    shared = np.minimum.reduceat(ids, cores) < np.maximum.reduceat(ids, cores)
    shared[[0, -1]] = True
    of_core = np.cumsum(begins) - 1
    same = np.flatnonzero(~begins[1:])
    begins[same + 1] = np.any(names[same] != names[same + 1], axis=1)
    first_row = np.flatnonzero(begins)
    n_rows = np.diff(first_row, append=n)
    chosen = shared[of_core[first_row]]
    first_row, n_rows = first_row[chosen], n_rows[chosen]
    low, high = ids[first_row], ids[first_row + n_rows - 1]
    at_edge = np.isin(of_core[first_row], [0, len(cores) - 1])

    names = names[first_row]
    holder, several = np.zeros(names.shape, np.int64), np.zeros(names.shape, bool)
    open_ends = []
    for a in range(REACH + 1):
        fits = np.flatnonzero(names[:, a])
        name = mix(names[fits, a] + mix(core[first_row[fits]].view(np.uint64) + np.uint64(a)))  # one core's passages at one place
        order = np.argsort(name, kind="stable")
        new = np.concatenate([[True], name[order][1:] != name[order][:-1]]) if len(order) else np.zeros(0, bool)
        if len(order):
            group = np.cumsum(new) - 1
            lowest = np.minimum.reduceat(low[fits][order], np.flatnonzero(new))[group]
            highest = np.maximum.reduceat(high[fits][order], np.flatnonzero(new))[group]
            holder[fits[order], a], several[fits[order], a] = lowest, lowest < highest
        mine = at_edge[fits] & (holder[fits, a] == low[fits])
        open_ends.append((fits[mine], np.full(mine.sum(), a), name[mine]))

    def spans(row: np.ndarray, least: np.ndarray, most: np.ndarray, holders: np.ndarray | None, passage: np.ndarray | None):
        nothing = pa.nulls(len(row), pa.int64())
        return pa.record_batch(
            [pa.array(ids[row]), pa.array(word[row] - (REACH - least)), pa.array(word[row] + CORE + most),
             nothing if holders is None else pa.array(holders), nothing if passage is None else pa.array(passage.view(np.int64))],
            ["doc_id", "start", "stop", "first_doc_id", "passage"],
        )

    changes = np.ones(holder.shape, bool)  # passages side by side with one holder make one span
    changes[:, 1:] = (holder[:, 1:] != holder[:, :-1]) | (several[:, 1:] != several[:, :-1])
    run = np.flatnonzero(changes)
    last = np.append(run[1:], changes.size) - 1
    run, last = run[several.ravel()[run]], last[several.ravel()[run]]
    item, row = _rows_of(run // (REACH + 1), first_row, n_rows)
    yield spans(row, (run % (REACH + 1))[item], (last % (REACH + 1))[item], holder.ravel()[run][item], None)

    variant, a, name = (np.concatenate(x) for x in zip(*open_ends))
    item, row = _rows_of(variant, first_row, n_rows)
    lowest = ids[row] == low[variant][item]
    item, row = item[lowest], row[lowest]
    yield spans(row, a[item], a[item], None, name[item])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE`` words or more that several documents hold.

    Returns ``(doc_id, start, stop, first_doc_id, repeated)``, one row for each stretch of words ``start`` to
    ``stop`` of a document. ``repeated`` is true where a smaller ``doc_id``, such as ``first_doc_id``, has the
    passage, so that dropping these stretches leaves one copy. Documents without shared passages have no
    row. Words are parted by ASCII white space and compared as they are; a document's repeats of itself don't
    count, nor do null, empty and shorter texts or rows without ``doc_id``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    order = ["core", "doc_id", "word"]
    cores = texts.mapInArrow(_place_rows, PLACE).repartitionByRange(*order).sortWithinPartitions(*order)
    met = cores.mapInArrow(_met, "doc_id long, word long").groupBy("doc_id").agg(F.collect_list("word").alias("words"))
    kept = texts.join(saved(met), "doc_id").mapInArrow(_suffix_rows, SUFFIX)
    order = ["core", "names", "doc_id", "word"]
    found = saved(kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, SPAN))
    # each partition named a passage for one document only: a window holds where that document has it, not all copies
    everywhere = Window.partitionBy("passage")
    across = (
        found.where("passage is not null")
        .withColumns({"first_doc_id": F.min("doc_id").over(everywhere), "last_doc_id": F.max("doc_id").over(everywhere)})
        .where("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    spans = found.where("passage is null").unionByName(across).withColumn("repeated", F.col("doc_id") != F.col("first_doc_id"))
    reached = F.expr("max(stop) over (partition by doc_id, repeated order by start rows between unbounded preceding and 1 preceding)")
    apart = spans.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    stretch = F.expr("sum(apart) over (partition by doc_id, repeated order by start rows unbounded preceding)")
    return (
        apart.withColumn("stretch", stretch)
        .groupBy("doc_id", "repeated", "stretch")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_doc_id").alias("first_doc_id"))
        .select("doc_id", "start", "stop", "first_doc_id", "repeated")
    )


def without_words(text: str, starts: list[int], stops: list[int]) -> str:
    """``text`` without the words ``starts[i]`` to ``stops[i]`` and the white space after them."""
    raw = text.encode()
    at = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0d]+", raw)] + [len(raw)]
    out, done = [], 0
    for start, stop in sorted(zip(starts, stops)):
        out.append(raw[done : max(done, at[start])])
        done = max(done, at[min(stop, len(at) - 1)])
    return b"".join([*out, raw[done:]]).decode()


def _told_apart(rows: DataFrame) -> DataFrame:
    """``rows`` ``(row, doc_id, text)``; where different texts repeat a ``doc_id``, with numbers in the order of ``doc_id`` in its place."""
    keys = rows.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"))
    several = F.min("text_hash") != F.max("text_hash")
    if keys.groupBy("doc_id").agg(several.alias("several")).where("several").isEmpty():
        return rows
    order = ["doc_id", "text_hash"]
    ranged = keys.distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_keys = saved(ranged.withColumns({"all": F.lit(0), "block": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    numbers = saved(number_blocks(sorted_keys, ["all"]).select(*order, "line_no"))
    named = rows.withColumn("text_hash", F.xxhash64("text")).join(numbers, order, "left")
    return named.select("row", F.col("line_no").alias("doc_id"), "text")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every shared passage left only in the smallest ``doc_id`` that holds it; all columns stay.

    Different texts with one ``doc_id`` are documents of their own, in the order of their hashes. Rows without ``doc_id`` stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts, starts, stops):
        return texts.where(starts.isna(), [t if s is None else without_words(t, s, e) for t, s, e in zip(texts, starts, stops)])

    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    rows = _told_apart(docs.select(others, F.col("doc_id").cast("long").alias("doc_id"), "text"))
    gone = repeated_passages(rows).where("repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
    found = rows.join(saved(gone), "doc_id", "left")
    shorter = cut(F.when(F.col("gone").isNotNull(), F.col("text")), "gone.start", "gone.stop")  # only these go to Python
    done = found.withColumn("text", F.coalesce(shorter, "text"))
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
