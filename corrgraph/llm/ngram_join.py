"""Documents that share most of their word n-grams, by a similarity join with prefix filtering.

A document is its set of distinct n-grams, and two are linked if their sets have a Jaccard
similarity of ``percent`` or more. All sets are put in one order, rare n-grams first. Sets that
similar must then share one of their first few n-grams, so documents meet only there, where hardly
any others do. Pairs that meet are dropped if their sizes differ too much, if the shared n-gram
stands where too few can follow, or if the sets spread too differently over classes of n-grams: each class
with an n-gram more on one side tells of one that isn't shared (length, positional and suffix filter). What is
left is compared once more over 2048 classes, and then in full, each pair once.

How rare an n-gram is comes from counts over all documents in ``2**ORDER_BITS`` cells. The order only
decides how many pairs meet, never which are linked.

Thousands of near copies would meet in all pairs. So each of them is first compared with one other, the hub of
their n-gram, and what that links counts as one group. At the end all pairs
meet whose groups still differ: no link between groups is lost. Near copies share nearly all of their first n-grams,
so two sets don't meet again at an n-gram if the one before it is the same in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corrgraph.llm.batches import text_slices
from corrgraph.llm.components import connected
from corrgraph.llm.storage import saved
from corrgraph.llm.words import mix, span_hashes, words_of

ORDER_BITS, SLICE_BITS = 20, 14
HUB_ROUNDS = 1
BROADCAST_ROWS = 500_000  # of three numbers each
ODD_WORDS = 32  # of 64 classes each
TRAITS = ["n", "spread", "odd_a", "odd_b"]
NODE = ["id", "pos", *TRAITS]


def gram_sets(raw: np.ndarray, offsets: np.ndarray, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, gram)``: hashes of each text's distinct n-grams, sorted; a shorter text is one n-gram."""
    words = words_of(raw, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    width = np.minimum(words_each, np.diff(words.first))[text]
    at = np.flatnonzero(np.arange(len(text)) + width <= words.first[text + 1])
    text, gram = text[at], mix(span_hashes(words.hashes, at, at + width[at]))
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
    return text[new], gram[new]


def _rarity(docs: DataFrame, words_each: int) -> np.ndarray:
    """How often the n-grams of each cell occur, as a byte on a logarithmic scale."""
    cells = 1 << SLICE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in batches:
            for _, raw, offsets in text_slices(batch["text"]):
                _, gram = gram_sets(raw, offsets, words_each)
                counts += np.bincount((gram >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(counts))
        slices = [row.astype("<u4").tobytes() for row in counts.reshape(-1, cells)]
        yield pa.record_batch([pa.array(range(len(slices)), pa.int32()), pa.array(slices)], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            sums[row["slice"]] = sums.get(row["slice"], 0) + np.frombuffer(row["counts"], "<u4").astype(np.float64)
        levels = [np.minimum(4 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["slice", "counts"])

    parts = docs.select("text").mapInArrow(count, "slice int, counts binary").repartition("slice")
    levels = np.zeros(1 << ORDER_BITS, np.uint8)
    for row in parts.mapInArrow(add, "slice int, counts binary").collect():  # one byte for each cell in all
        levels[row["slice"] * cells : (row["slice"] + 1) * cells] = np.frombuffer(row["counts"], np.uint8)
    return levels


def _ceil(a: int, of: Column | np.ndarray, b: int):
    """``a * of / b``, rounded up."""
    return (of * a + b - 1) // b if isinstance(of, np.ndarray) else F.floor((of * a + b - 1) / b)


def _odd_classes(text: np.ndarray, gram: np.ndarray, texts: int) -> np.ndarray:
    """For each text, a bit for each class of n-grams, by their first bits, that is set if the class has an odd number of them."""
    word = text * ODD_WORDS + (gram >> np.uint64(59)).astype(np.int64)  # in order, as the n-grams are sorted
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    odd = np.zeros(texts * ODD_WORDS, np.uint64)
    odd[word[starts]] = np.bitwise_xor.reduceat(np.uint64(1) << (gram >> np.uint64(53) & np.uint64(63)), starts)
    return odd.reshape(texts, ODD_WORDS)


def _summaries(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, id, n, spread, odd_a, odd_b, odd, prefix)`` of each row: its set's name, size, spread and first n-grams.

    ``spread`` has the sizes of eight classes of n-grams, up to multiples of 256. ``odd`` tells for 2048 classes if they are
    odd, and ``odd_a`` and ``odd_b`` for 128 classes made of these.
    """
    rarity = _rarity(docs, words_each)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch["text"]):
                texts = len(offsets) - 1
                text, gram = gram_sets(raw, offsets, words_each)
                n = np.bincount(text, minlength=texts)
                first = np.concatenate([[0], np.cumsum(n)])
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram), dtype=np.uint64)])
                name = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64))
                spread = np.bincount(text * 8 + (gram & np.uint64(7)).astype(np.int64), minlength=8 * texts).astype(np.uint8)
                odd = _odd_classes(text, gram, texts)
                few = np.bitwise_xor.reduce(odd.reshape(texts, ODD_WORDS // 2, 2), axis=1).view(np.int64)
                order = np.lexsort((gram, rarity[gram >> np.uint64(64 - ORDER_BITS)], text))
                # sets with one n-gram more are too different if the set is very small
                length = np.where(100 * n >= percent * (n + 1), n - _ceil(percent, n, 100) + 1, 0)
                chosen = np.arange(len(gram)) - first[text] < length[text]
                ends = np.concatenate([[0], np.cumsum(length)])
                part = batch.slice(row, texts)
                prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gram[order][chosen].view(np.int64)))
                odd = pa.ListArray.from_arrays(pa.array(np.arange(texts + 1) * ODD_WORDS, pa.int32()), pa.array(odd.reshape(-1).view(np.int64)))
                numbers = [name.view(np.int64), n, spread.view(np.int64), few[:, 0].copy(), few[:, 1].copy()]
                yield pa.record_batch(
                    [part["doc_id"], part["text_hash"], *map(pa.array, numbers), odd, prefix],
                    ["doc_id", "text_hash", "id", *TRAITS, "odd", "prefix"],
                )

    schema = "doc_id long, text_hash long, id long, n long, spread long, odd_a long, odd_b long, odd array<long>, prefix array<long>"
    return _named(docs).mapInArrow(run, schema)


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def _may_link(a: str, b: str, percent: int, at_first: bool = False) -> Column:
    """The length, positional and suffix filters for two sets that meet at an n-gram.

    With ``at_first`` a similar pair need only pass at the first n-gram it shares, before which nothing is shared.
    """
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.pos"), F.col(f"{b}.pos")
    shared = _ceil(percent, n + m, 100 + percent)
    apart = F.lit(0)
    for k in range(0, 64, 8):
        here, there = (F.shiftright(f"{side}.spread", k).bitwiseAND(F.lit(255)) for side in (a, b))
        d = F.abs(here - there)
        apart = apart + F.least(d, 256 - d)
    odd = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in ("odd_a", "odd_b")), F.lit(0))
    before = F.lit(0) if at_first else F.least(i, j)
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (before + 1 + F.least(n - i - 1, m - j - 1) >= shared)
        & (F.greatest(apart, odd) <= n + m - 2 * shared)
    )


def _meetings(a: DataFrame, b: DataFrame, percent: int, with_hubs: bool) -> DataFrame:
    """Pairs ``(a, b)`` that may be similar, from sets ``(gram, a)`` and either hubs or all sets ``(gram, b)``."""
    if with_hubs:
        once = F.col("a.id") != F.col("b.id")
    else:  # with the same n-gram before this one, they have met there
        once = (F.col("a.id") < F.col("b.id")) & ~F.coalesce(F.col("a.last") == F.col("b.last"), F.lit(False))
    pairs = a.join(b, "gram").where(once & (F.col("a.root") != F.col("b.root")) & _may_link("a", "b", percent, at_first=not with_hubs))
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))


def _close(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that differ in too many of the 2048 classes to be similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    marks = saved(sets.select("id", "n", "odd").join(wanted, "id", "left_semi"))
    both = pairs.join(marks.toDF("a", "n", "x"), "a").join(marks.toDF("b", "m", "y"), "b")
    sizes = F.col("n") + F.col("m")
    bits = F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, more: total + more)
    return saved(both.where(apart <= sizes - 2 * _ceil(percent, sizes, 100 + percent)).select("a", "b"))


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Those of ``pairs`` ``(a, b)`` of ``sets`` that are similar enough, by comparing them in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch["text"]):
                text, gram = gram_sets(raw, offsets, words_each)
                ends = np.searchsorted(text, np.arange(len(offsets)))
                grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gram.view(np.int64)))
                yield pa.record_batch([batch["id"].slice(row, len(grams)), grams], ["id", "grams"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = saved(sets.join(wanted, "id").select("id", F.col("doc_id").alias("at"), "text_hash"))
    few = held.count() <= BROADCAST_ROWS  # then the texts needn't be shuffled to find those that are wanted
    texts = _named(docs).join(F.broadcast(held) if few else held, ["text_hash"]).where(F.col("doc_id").eqNullSafe(F.col("at"))).select("id", "text")
    full = saved(texts.mapInArrow(run, "id long, grams array<long>"))
    if full.count() > held.count():  # some rows repeat both id and text
        full = saved(full.dropDuplicates(["id"]))
    both = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
    shared, sizes = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return both.where(shared * (100 + percent) >= sizes * percent).select("a", "b")


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents with similar n-grams: ``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    N-grams have ``words_each`` words, parted by ASCII white space, with A-Z in lower case; a text with fewer words is one
    n-gram. Two documents are linked if they share ``percent`` of their distinct n-grams or more. ``component_id`` is
    the smallest ``doc_id`` that links lead to, the document's own included. Null texts and texts without words have no n-grams and
    no links. Rows that repeat a ``doc_id`` are judged each by its text; a null ``doc_id`` is never a ``component_id`` of others.
    Sets are named by 64-bit hashes.
    """
    rows = saved(_summaries(docs, words_each, percent))
    # one row, the first, stands for all with the same set
    first = F.min(F.struct("doc_id", "text_hash", *TRAITS, "odd", "prefix"))
    sets = saved(rows.where("size(prefix) > 0").groupBy("id").agg(first.alias("first")).select("id", "first.*"))
    placed = sets.select("id", F.posexplode("prefix").alias("pos", "gram"))
    common = saved(placed.groupBy("gram").count().where("count > 1").select("gram"))
    last = F.lag("gram").over(Window.partitionBy("id").orderBy("pos")).alias("last")
    met = placed.join(common, "gram").select("*", last).join(sets.select("id", *TRAITS), "id")
    met = saved(met).withColumn("root", F.col("id"))
    roots, links = None, None
    for turn in range(HUB_ROUNDS + 1):
        if roots is not None:
            met = met.drop("root").join(roots.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
            several = met.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
            met = saved(met.join(several, "gram"))
        a, b = (met.select("gram", F.struct(*NODE, "root", "last").alias(side)) for side in "ab")
        if turn < HUB_ROUNDS:
            b = met.groupBy("gram").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "id"), *NODE, "root")).alias("b"))
        pairs = saved(_meetings(a, b, percent, with_hubs=turn < HUB_ROUNDS).distinct())
        pairs = _close(sets, pairs, percent)
        if pairs.isEmpty():
            continue
        found = _links(docs, sets, pairs, words_each, percent)
        links = saved(found if links is None else links.unionByName(found))
        roots = connected(links)
    classes = rows.where("n > 0").withColumn("root", F.col("id"))
    if roots is not None:
        classes = classes.drop("root").join(roots.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = saved(classes.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    linked = classes.join(smallest, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
