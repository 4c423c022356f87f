"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are hashed single words, pairs of neighbours and pairs with one word left out
between them. Each counts once for a text, so that a long text doesn't dilute a few
telling words. Every weight has its own learning rate, and the L1 term
leaves most of them at zero. What is left fits in a few kilobytes, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.batches import text_slices
from corrgraph.llm.words import IS_SPACE_OR_MARK, mix, words_of

FEATURE_BITS = 22
SKIPS = (1, 2)  # distances between the words of a pair


def features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` for every word and word pair of some texts, repeats included."""
    words = words_of(raw, offsets, between=IS_SPACE_OR_MARK)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    texts, found = [text], [words.hashes]
    for skip in SKIPS:
        same = text[skip:] == text[:-skip]
        pair = mix(words.hashes[:-skip] * np.uint64(2 * skip + 1) + words.hashes[skip:])
        texts.append(text[:-skip][same])
        found.append(pair[same])
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def train_ftrl(
    examples: list[np.ndarray], labels: list[int], passes: int = 3,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0,
) -> tuple[np.ndarray, np.ndarray, float]:
    """``(features, weights, bias)`` with only the weights that aren't zero.

    ``examples`` hold the distinct features of each text. ``alpha`` and ``beta`` set each weight's rate.
    """
    z, n = np.zeros(2**FEATURE_BITS), np.zeros(2**FEATURE_BITS)
    bias_z = bias_n = 0.0

    def weights(z, n):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes):
        for at, label in zip(examples, labels):
            w = weights(z[at], n[at])
            bias = -bias_z * alpha / (beta + bias_n**0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
            bias_z += g - ((bias_n + g * g) ** 0.5 - bias_n**0.5) / alpha * bias
            bias_n += g * g
    used = np.flatnonzero(np.abs(z) > l1)
    return used, weights(z[used], n[used]), -bias_z * alpha / (beta + bias_n**0.5)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on the rows of ``labels`` ``(doc_id, toxic)`` and their texts in ``docs``.

    At most ``max_rows`` labelled rows are used, those with the smallest hashes of ``doc_id``; one task
    trains on them. Null labels and texts are left out. Without any row every score is 0.5.
    """
    rows = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch["text"]):
                text, found = features(raw, offsets)
                both = np.unique(text << FEATURE_BITS | found)
                cuts = np.searchsorted(both >> FEATURE_BITS, np.arange(1, len(offsets) - 1))
                lists = [(x & (2**FEATURE_BITS - 1)).astype("<i4").tobytes() for x in np.split(both, cuts)]
                part = batch.slice(row, len(lists))
                yield pa.record_batch([part["doc_id"], part["toxic"], pa.array(lists, pa.binary())], ["doc_id", "toxic", "found"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None:
            return
        examples = [np.frombuffer(x.as_py(), "<i4") for x in rows["found"]]
        used, weights, bias = train_ftrl(examples, rows["toxic"].to_pylist())
        yield pa.record_batch([pa.array([*used.tolist(), -1]), pa.array([*weights.tolist(), bias])], ["feature", "weight"])

    shrunk = known.mapInArrow(shrink, "doc_id long, toxic int, found binary")
    ordered = shrunk.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "toxic")
    model = ordered.mapInArrow(train, "feature long, weight double").toPandas()
    used = model["feature"].to_numpy() >= 0
    bias = float(model["weight"][~used].sum())
    return model["feature"].to_numpy()[used], model["weight"].to_numpy()[used], bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``(doc_id, score)``: the probability that each whole text is toxic; null and empty texts get the base rate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, weights, bias = model
        weight = np.zeros(2**FEATURE_BITS, np.float32)
        weight[used] = weights
        for batch in batches:
            sums = np.full(batch.num_rows, bias)
            for row, raw, offsets in text_slices(batch["text"]):
                text, found = features(raw, offsets)
                telling = weight[found] != 0
                both = np.unique(text[telling] << FEATURE_BITS | found[telling])
                np.add.at(sums, row + (both >> FEATURE_BITS), weight[both & (2**FEATURE_BITS - 1)])
            yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(-sums)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
