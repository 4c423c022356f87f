"""Near duplicates by SimHash: fingerprints that differ in few bits, found by a trie join.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles. The join sees the fingerprints as a binary trie. It walks pairs of
nodes downwards together, adds up the bits in which they differ, and leaves a
pair as soon as it differs in more bits than allowed.

To share the walk among tasks, the bits are cut into ``max_bits + 1`` runs. Two
fingerprints that differ in at most ``max_bits`` bits agree in one run at least, so
each run in turn moves to the top of the trie, and the subtree under each of its
values is walked alone. A subtree with very many fingerprints is split into pairs
of its own subtrees. Each walk returns one link for each fingerprint to the root
of what it is connected to, not all pairs, and connected components do the rest. Documents come in only at the end, so
that rows without an id link nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.batches import whole_groups
from corrgraph.llm.components import connected
from corrgraph.llm.storage import saved

SUBTREE = ["run", "a", "b", "depth"]
SPLIT_BITS = 6
FULL_SUBTREE = 50_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer.

    A-Z count as lower case, ASCII white space separates words, and shingles vote as often
    as they occur. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in zip(starts, stops)]), np.uint8)
    votes = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(stops)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)``, one row for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``n`` items by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def trie_links(fps: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the fingerprints of one group that differ in at most ``max_bits`` bits.

    ``fps`` (uint64) is sorted within each ``group``; equal fingerprints occur once.
    """
    edge = np.flatnonzero(np.diff(group)) + 1
    low = np.concatenate([[0], edge]).astype(np.int64)
    high = np.concatenate([edge, [len(fps)]]).astype(np.int64)
    left, right = (low, high), (low, high)  # ranges of fps below the two nodes of each pair
    differ = np.zeros(len(low), np.int8)
    for bit in range(63, -1, -1):
        own = left[0] == right[0]
        keep = ~own | (left[1] - left[0] > 1)  # a fingerprint alone has no partner
        left, right = ([x[keep] for x in side] for side in (left, right))
        differ, own = differ[keep], own[keep]
        if not len(own):
            break
        ones = np.concatenate([[0], np.cumsum((fps >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
        halves = []
        for lo, hi in (left, right):
            middle = hi - (ones[hi] - ones[lo])
            halves.append(((lo, middle), (middle, hi)))
        parts = []
        for i in (0, 1):
            for j in (0, 1):
                (a0, a1), (b0, b1), d = halves[0][i], halves[1][j], differ + (i != j)
                ok = (a1 > a0) & (b1 > b0) & (d <= max_bits)
                if i > j:
                    ok &= ~own  # the mirror image of another pair
                parts.append((a0[ok], a1[ok], b0[ok], b1[ok], d[ok]))
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*parts))
        left, right = (a0, a1), (b0, b1)
    pairs = left[0] != right[0]
    return left[0][pairs], right[0][pairs]


def _subtrees(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``nodes`` ``(fp, first)`` under each subtree to walk: adds ``bits`` and the subtree's ``run, a, b, depth``.

    ``a`` and ``b`` are the subtree's top bits, ``depth`` of them. Where a subtree is full, they
    are the tops of two of its own subtrees that differ in at most ``max_bits`` bits.
    """
    widths = [64 // (max_bits + 1) + (i < 64 % (max_bits + 1)) for i in range(max_bits + 1)]
    todo = None
    for i, width in enumerate(widths):
        by = sum(widths[:i])
        bits = F.expr(f"shiftleft(fp, {by}) | shiftrightunsigned(fp, {64 - by})") if by else F.col("fp")
        top = F.shiftrightunsigned("bits", 64 - width)
        part = nodes.withColumn("bits", bits).withColumns({"run": F.lit(i), "a": top, "b": top, "depth": F.lit(width)})
        todo = part if todo is None else todo.unionByName(part)
    masks = [F.lit(m).cast("long") for m in range(2**SPLIT_BITS) if m.bit_count() <= max_bits]
    done = []
    while True:
        sizes = todo.groupBy(*SUBTREE).count()
        full = saved(sizes.where(f"count > {FULL_SUBTREE} and depth <= {64 - SPLIT_BITS}").drop("count"))
        if full.isEmpty():
            break
        done.append(todo.join(full, SUBTREE, "left_anti"))
        mine = F.expr(f"shiftrightunsigned(bits, 64 - depth - {SPLIT_BITS})")
        other_top = F.expr(f"if(shiftrightunsigned(mine, {SPLIT_BITS}) = a, b, a)")
        other = F.shiftleft(other_top, SPLIT_BITS).bitwiseOR(F.col("mine").bitwiseAND(F.lit(2**SPLIT_BITS - 1)))
        todo = saved(
            todo.join(full, SUBTREE)
            .withColumn("mine", mine)
            .withColumn("mask", F.explode(F.array(*masks)))
            .withColumn("other", other.bitwiseXOR(F.col("mask")))
            .where(F.bit_count(F.col("mine").bitwiseXOR(F.col("other"))) <= max_bits)
            .withColumns({"a": F.least("mine", "other"), "b": F.greatest("mine", "other"), "depth": F.col("depth") + SPLIT_BITS})
            .select(*todo.columns)
        )
    for part in done:
        todo = todo.unionByName(part)
    return todo


def _walk(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, SUBTREE):
        keys = [table[c].to_numpy() for c in SUBTREE]
        edges = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        group = np.concatenate([[0], np.cumsum(edges)])
        bits, first = table["bits"].to_numpy().view(np.uint64), table["first"].to_numpy()
        order = np.lexsort((bits, group))  # Spark sorts signed integers
        a, b = trie_links(bits[order], group, max_bits)
        root = _roots(len(order), a, b)
        linked = root != np.arange(len(order))
        first = first[order]
        yield pa.record_batch([pa.array(first[linked]), pa.array(first[root[linked]])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Classes of near-equal texts: ``(doc_id, fp, component_id)``, one row for each row of ``docs``.

    Two fingerprints are linked if they differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest ``doc_id`` that links lead to, the document's own included. Null and empty texts
    have fingerprint 0 and are linked like any other. A class in which every ``doc_id`` is null has a null ``component_id``.
    """
    fps = saved(fingerprints(docs, shingle_words))
    nodes = saved(fps.groupBy("fp").agg(F.min("doc_id").alias("least")).withColumn("first", F.col("fp")))
    links = (
        _subtrees(nodes.drop("least"), max_bits)
        .repartition(*SUBTREE)
        .sortWithinPartitions(*SUBTREE)
        .mapInArrow(lambda batches: _walk(batches, max_bits), "a long, b long")
    )
    roots = connected(links).withColumnRenamed("node", "fp")
    placed = saved(nodes.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = saved(placed.join(smallest, "root").select("fp", "component_id"))
    return fps.join(classes, "fp").select("doc_id", "fp", "component_id")


def _numbered(docs: DataFrame) -> tuple[DataFrame, int | None]:
    """``docs`` with numbers above every ``doc_id`` in place of null ones, and the largest ``doc_id``; None if no id is null."""
    unnamed = saved(docs.where("doc_id is null").withColumn("doc_id", F.monotonically_increasing_id()))
    part, place = F.shiftright("doc_id", 33), F.col("doc_id").bitwiseAND(F.lit(2**33 - 1))
    parts, places = unnamed.agg(F.max(part) + 1, F.max(place) + 1).first()
    if parts is None:
        return docs, None
    top = docs.agg(F.max(F.col("doc_id").cast("long"))).first()[0]
    top = -1 if top is None else top
    if top + parts * places >= 2**63:
        raise ValueError(f"no numbers are left above doc_id {top} for the documents without one")
    numbers = F.lit(top + 1).cast("long") + part + place * F.lit(parts)
    return docs.where("doc_id is not null").unionByName(unnamed.withColumn("doc_id", numbers)), top


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each class of near-equal texts; all columns stay.

    Rows with a null ``doc_id`` come after all others: one of them stays where its class has no ``doc_id``.
    """
    rows, top = _numbered(docs)
    classes = near_duplicates(rows, shingle_words, max_bits)
    stay = classes.where("doc_id = component_id").select("doc_id").distinct()
    kept = rows.join(stay, "doc_id", "left_semi")
    if top is None:
        return kept
    return kept.withColumn("doc_id", F.when(F.col("doc_id") <= top, F.col("doc_id")).cast(docs.schema["doc_id"].dataType))
