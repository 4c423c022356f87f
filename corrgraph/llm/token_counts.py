"""Counts of word pieces by greedy longest match, in time linear in the text.

The pieces form a trie. Each node also knows how many pieces are final when the
next byte doesn't continue it, and the node from which matching then goes on. A word
is counted in one pass, without going back and without building its pieces.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_WORDS = 500_000


class PieceCounter:
    """Counts the pieces of a word. Pieces that begin with a space begin words, the others go on."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            whole.add(node)
        # fall[v]: where matching goes on after v's final pieces, -1 if no pieces spell v; popped[v]: their number
        self.fall, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in self.next[node].items():
                    below.append(child)
                    if child in whole:
                        self.fall[child], self.popped[child] = 0, 1
                        continue
                    at, popped = self.fall[node], self.popped[node]
                    while at >= 0 and byte not in self.next[at]:
                        at, popped = self.fall[at], popped + self.popped[at]
                    if at >= 0:
                        self.fall[child], self.popped[child] = self.next[at][byte], popped
            level = below
        self.count = functools.lru_cache(KNOWN_WORDS)(self._count)

    def _count(self, word: bytes) -> int:
        """Pieces of the word, or 1, one unknown piece, if pieces can't spell it."""
        node = total = 0
        for byte in b" " + word:
            while byte not in self.next[node]:
                total, node = total + self.popped[node], self.fall[node]
                if node < 0 or (node == 0 and byte not in self.next[0]):
                    return 1
            node = self.next[node][byte]
        while node:
            total, node = total + self.popped[node], self.fall[node]
            if node < 0:
                return 1
        return total


@functools.cache
def piece_counter(tokenizer_dir: str | None = None) -> PieceCounter:
    """A counter over the vocabulary ``byte_bpe_50k`` of ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines])


def count_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_words, n_pieces)`` of each whole text, 0 for texts without words. ASCII white space parts words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(tokenizer_dir).count
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch["text"]]
            counts = [sum(map(count, w)) for w in words]
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, words), pa.int64()), pa.array(counts, pa.int64())],
                                  ["doc_id", "n_words", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")
