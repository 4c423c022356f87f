"""Counts that quality rules look at, for whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.batches import text_slices
from corrgraph.llm.words import BYTE_CODES, IS_SPACE, span_hashes, words_of

REPEAT_WORDS = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


def _later_copies(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occurred before in the same text, and which occur twice or more in it."""
    order = np.lexsort((np.arange(len(value)), value, text))
    same = (value[order][1:] == value[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, several = np.zeros(len(value), bool), np.zeros(len(value), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return later, several


def count_texts(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``COUNTS`` for each of the texts ``raw[offsets[i]:offsets[i + 1]]``."""
    n = len(offsets) - 1
    words = words_of(raw, offsets, fold_case=False)

    def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[first[1:]] - sums[first[:-1]]

    in_word = ~IS_SPACE[raw]
    breaks = np.flatnonzero(raw == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    stop = np.sort(np.concatenate([offsets[1:], breaks]))
    line_text = np.repeat(np.arange(n), per_text(raw == 10, offsets) + 1)
    wordy = np.concatenate([[0], np.cumsum(in_word)])
    full = wordy[stop] > wordy[start]
    again, _ = _later_copies(line_text[full], span_hashes(BYTE_CODES[raw], start[full], stop[full]))

    text = np.repeat(np.arange(n), np.diff(words.first))
    at = np.flatnonzero(words.first[text + 1] - np.arange(len(text)) >= REPEAT_WORDS)
    _, several = _later_copies(text[at], span_hashes(words.hashes, at, at + REPEAT_WORDS))
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, at[several], 1)
    np.add.at(cover, at[several] + REPEAT_WORDS, -1)
    return [
        np.diff(words.first), per_text(in_word & (raw & 0xC0 != 0x80), offsets), per_text(IS_SYMBOL[raw], offsets),
        per_text(raw == 10, offsets) + 1, np.bincount(line_text[full][again], minlength=n),
        per_text(np.cumsum(cover[:-1]) > 0, words.first),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source)`` and the ``COUNTS`` of each whole text; null texts are empty.

    ``n_words`` words between ASCII white space, their ``word_chars`` characters, ``n_symbols`` of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one, and
    ``n_repeat_words`` words inside runs of ``REPEAT_WORDS`` words that occur again in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                counts = [pa.array(c, pa.int64()) for c in count_texts(raw, offsets)]
                yield pa.record_batch([part["doc_id"], part["lang"], part["source"], *counts], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
