"""64-bit hashes of all words of many texts at once, with array operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_SPACE_OR_MARK = IS_SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(of: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``BASE`` or ``INVERSE``, kept up to the longest asked for."""
    if len(_powers[of]) < n:
        steps = np.full(max(n, 1 << 20), of)
        steps[0] = 1
        _powers[of] = np.multiply.accumulate(steps)
    return _powers[of][:n]


def span_hashes(codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:stop]`` for each span, from one running sum."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    return mix((sums[stop] - sums[start]) * powers(INVERSE, len(codes) + 1)[start])


class Words(NamedTuple):
    """Words of several texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


def words_of(raw: np.ndarray, offsets: np.ndarray, fold_case: bool = True, between: np.ndarray = IS_SPACE) -> Words:
    """The words, runs without a byte of ``between``, of the texts ``raw[offsets[i]:offsets[i + 1]]``."""
    inside = ~between[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes((FOLDED_CODES if fold_case else BYTE_CODES)[raw], start, stop)
    return Words(hashes, start, stop, np.searchsorted(start, offsets))
