"""Seeded priorities and ordering keys.

A priority is the first 15 hexadecimal digits (60 bits) of the MD5 digest of
the text ``"<seed>:<vertex>"`` (or ``"<seed>:<u>:<v>"`` for an edge), read as a
non-negative integer. Lower comes first, ties go to the lower id. Because a
priority depends only on the seed and the id, it can be recomputed anywhere
without a lookup, and every run with the same seed gives the same clustering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def _md5_prefix(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def priority(seed, vertex: Column) -> Column:
    """Priority of ``vertex`` under ``seed`` (an int or a Column)."""
    return _md5_prefix(F.concat(_text(seed), F.lit(":"), vertex.cast("string")))


def edge_priority(seed, u: Column, v: Column) -> Column:
    """Priority of the edge ``(u, v)`` under ``seed``; write ``u < v``."""
    return _md5_prefix(
        F.concat(_text(seed), F.lit(":"), u.cast("string"), F.lit(":"), v.cast("string"))
    )


def order_key(prio: Column, vertex: Column) -> Column:
    """A struct ordered by priority, then id: the order all starts and pivots use.

    ``prio`` may itself be a struct (stratified seeding orders by band first).
    """
    return F.struct(prio.alias("priority"), vertex.alias("id"))


def degree_band(degree: Column) -> Column:
    """Number of binary digits of a positive degree: 1, 2-3, 4-7, ... map to 1, 2, 3."""
    return F.length(F.bin(degree)).cast("int")
