"""Exact encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

The merging encoder joins the best-scored neighbours again and again. The same ids
come out without merging: take the longest piece at each place, and accept it only
if merging would leave it next to the piece before. An Aho-Corasick automaton finds
all pieces of a chunk in one pass. When no piece fits at a place, the place is marked
in a bit field as failed and the search steps back. Chunks are words with their leading
spaces; no piece reaches from a word into the next, so a word's ids are kept for its
next occurrence.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
KNOWN_CHUNKS, KNOWN_PAIRS = 300_000, 300_000
KNOWN_LENGTH = 64  # longer chunks, as in texts without spaces, aren't kept
_CHUNK = re.compile(r" +[^ ]*")


class PieceCodec(dict):
    """Maps a chunk, a word with its leading spaces, to its ids as unsigned 32-bit integers."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin, self.end = model.bos_id(), model.eos_id()
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text = {i: pieces[i].replace(SPACE, " ") for i in plain}
        if any(" " in t.lstrip(" ") for t in self.text.values()):
            raise ValueError("the vocabulary has pieces that reach over a word's end")
        self.score = {t: model.get_score(i) for i, t in self.text.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = np.full(len(pieces), b"", object)
        for i, t in self.text.items():
            self.surface[i] = t.encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.fits = functools.lru_cache(KNOWN_PAIRS)(self._fits)

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the pieces in a chunk; decoding does without it."""
        found = ahocorasick.Automaton()
        for i, t in self.text.items():
            found.add_word(t, (i, len(t)))
        found.make_automaton()
        return found

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the text of two pieces anew gives these two pieces."""
        parts = list(self.text[a] + self.text[b])
        while len(parts) > 1:
            scores = [self.score.get(x + y, -np.inf) for x, y in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [self.text[a], self.text[b]]

    def _encode(self, chunk: str) -> list[int]:
        found: list[list[tuple[int, int]]] = [[] for _ in chunk]  # by place, shortest piece first
        for last, (piece, n) in self.automaton.iter(chunk):
            found[last + 1 - n].append((piece, n))
        failed = 0
        path: list[tuple[int, int, int]] = []  # (place, piece or -1, index in found)
        at, choice = 0, len(found[0]) - 1
        while at < len(chunk):
            options, before = found[at], path[-1][1] if path else -1
            if not options:  # a character without a piece is spelt in bytes and fits anywhere
                if not failed >> (at + 1) & 1:
                    path.append((at, -1, 0))
                    at += 1
                    choice = len(found[at]) - 1 if at < len(chunk) else 0
                    continue
                choice = -1
            while choice >= 0:
                piece, n = options[choice]
                if not failed >> (at + n) & 1 and (before < 0 or self.fits(before, piece)):
                    break
                choice -= 1
            if choice >= 0:
                path.append((at, piece, choice))
                at += n
                choice = len(found[at]) - 1 if at < len(chunk) else 0
            else:
                failed |= 1 << at
                at, _, choice = path.pop()
                choice -= 1
        ids: list[int] = []
        for place, piece, _ in path:
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in chunk[place].encode()]
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        ids = array("I", self._encode(chunk)).tobytes()
        if len(chunk) <= KNOWN_LENGTH:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids between the begin and end ids, as unsigned 32-bit integers."""
        text = text.replace(SPACE, " ")
        if not text:
            chunks = []
        elif "  " in text or "\0" in text or text[0] == " ":
            chunks = _CHUNK.findall(" " + text)
        else:
            chunks = (" " + text.replace(" ", "\0 ")).split("\0")
        return b"".join([array("I", [self.begin]).tobytes(), *map(self.__getitem__, chunks), array("I", [self.end]).tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        text = b"".join(self.surface[np.frombuffer(ids, np.uint32)].tolist()).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@functools.cache
def piece_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """The vocabulary ``piece_bpe_32k`` of ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR)."""
    return PieceCodec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of each whole text, begin and end ids included; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(tokenizer_dir)
        for batch in batches:
            ids = pa.array([codec.encode(t.as_py() or "") for t in batch["text"]], pa.binary())
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)`` for the rows of :func:`encode_texts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(tokenizer_dir)
        for batch in batches:
            texts = pa.array([codec.decode(x.as_py()) for x in batch["ids"]], pa.string())
            yield pa.record_batch([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
