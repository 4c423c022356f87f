"""Packing of tokenised documents into training sequences with a controlled mixture of sources.

Each source is a queue of documents. Deficit round-robin fills a window: in each
round a source earns its share of the window in tokens, and sends that many once
it has earned a piece worth sending. What it hasn't sent stays its credit in the
next window. Shares are those of the sources in the whole corpus.

Documents are dealt over parts of about equal size by a hash of their id, and each
part is packed alone. What the earlier parts sent too much or too little of a
source is known from their token counts, and a part begins with that credit.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.byte_tokens import byte_tokens
from corrgraph.llm.storage import saved

END_ID = 0
PART_TOKENS = 4_000_000
SMALLEST_PIECE = 128
PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, source, n_tokens, ids)``: 16-bit ids of each whole text, then ``END_ID``. Null texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(tokenizer_dir)
        end = np.uint16(END_ID).tobytes()
        for batch in batches:
            ids = [tokens.ids(t.as_py() or "") + end for t in batch["text"]]
            counts = pa.array([len(x) // 2 for x in ids], pa.int64())
            yield pa.record_batch([batch["doc_id"], batch["source"], counts, pa.array(ids, pa.binary())],
                                  ["doc_id", "source", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, n_tokens long, ids binary")


def fill_windows(queues: dict, shares: dict, credit: dict, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of all documents in ``queues``.

    ``queues`` holds ``(document, tokens)`` by source, ``shares`` the part of each window that a source
    is due, and ``credit`` what it is due from before. All sequences are full, but for the last tokens:
    they form sequences whose lengths are powers of two, so nothing is padded.
    """
    queues = {s: deque(q) for s, q in queues.items()}
    credit = {s: credit.get(s, 0.0) for s in queues}
    left = sum(n for q in queues.values() for _, n in q)
    sequence, offset, size, done = 0, 0, window, dict.fromkeys(queues, 0)
    while left:
        for s in queues:
            credit[s] += shares[s] * window
        ready = [s for s in queues if credit[s] >= SMALLEST_PIECE] or [max(queues, key=credit.get)]
        for s in ready:
            queue, due = queues[s], max(int(credit[s]), SMALLEST_PIECE)
            while due and queue:
                if not offset:
                    size = window if left >= window else 1 << (left.bit_length() - 1)
                document, n = queue[0]
                take = min(due, n - done[s], size - offset)
                yield document, done[s], take, sequence, offset
                credit[s] -= take
                due, left, offset, done[s] = due - take, left - take, offset + take, done[s] + take
                if done[s] == n:
                    queue.popleft()
                    done[s] = 0
                if offset == size:
                    sequence, offset = sequence + 1, 0
            if not queue:
                del queues[s]


def pack(docs: DataFrame, window: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most ``window`` tokens over all documents, as their pieces.

    Returns ``(doc_id, start, doc_tokens, sequence_id, offset, ids)``: the piece of a document that
    begins after ``start`` of its ``doc_tokens`` ids and stands at ``offset`` of the sequence. ``ids`` are
    little-endian unsigned 32-bit integers. Every id, the closing ``END_ID`` of each document included, lies
    in exactly one piece. A null source is a source of its own; repeated rows are packed as often as they occur.
    """
    tokens = saved(tokenized(docs, tokenizer_dir))
    sources = saved(tokens.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens")))
    total = sources.agg(F.sum("source_tokens")).first()[0] or 0
    parts = total // PART_TOKENS + 1
    tokens = tokens.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    # what a source is due before part p, less what the parts before p hold of it
    sent = tokens.groupBy("part", "source").agg(F.sum("n_tokens").alias("sent"))
    before = F.expr("sum(sent) over (partition by source order by part) - sent")
    share = F.col("source_tokens") / total
    credits = saved(
        sent.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("part", "source", share.alias("share"), (F.col("source_tokens") * F.col("part") / parts - before).alias("credit"))
    )

    def run(rows: pa.Table, due: pa.Table) -> pa.Table:
        rows = rows.sort_by([("source", "ascending"), ("doc_id", "ascending")])
        part, ids, doc_ids = due["part"][0].as_py() if due.num_rows else 0, rows["ids"], rows["doc_id"].to_pylist()
        counts, queues = rows["n_tokens"].to_pylist(), {}
        for i, source in enumerate(rows["source"].to_pylist()):
            queues.setdefault(source, []).append((i, counts[i]))
        names = due["source"].to_pylist()
        shares, credit = (dict(zip(names, due[c].to_pylist())) for c in ("share", "credit"))
        out, at, wide = [], -1, np.zeros(0, "<u4")
        for i, start, n, sequence, offset in fill_windows(queues, shares, credit, window):
            if i != at:
                at, wide = i, np.frombuffer(ids[i].as_buffer(), np.uint16).astype("<u4")
            out.append((doc_ids[i], start, counts[i], (part << 32) + sequence, offset, wide[start : start + n].tobytes()))
        columns = list(zip(*out)) or [[]] * 6
        kinds = [pa.int64()] * 5 + [pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], PIECES.replace(" long", "").replace(" binary", "").split(", "))

    return tokens.groupBy("part").cogroup(credits.groupBy("part")).applyInArrow(run, PIECES)
