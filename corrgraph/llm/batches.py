"""Arrow batches inside tasks: whole groups of sorted rows, and texts as byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never part the rows of one key; the input is sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        edge = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            edge |= values[1:] != values[:-1]
        cuts = np.flatnonzero(edge)
        if len(cuts):
            yield table.slice(0, cuts[-1] + 1)
            table = table.slice(cuts[-1] + 1)
        held = table.to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``max_bytes`` of UTF-8; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield row, raw[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop
