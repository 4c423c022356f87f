"""Where the members of a ZIP file lie, read from its directories, ZIP64 ones included.

Only the directory at the file's end and the short header before a member are read.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

STORED = 0


class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int


def _read(file: BinaryIO, at: int, n: int) -> bytes:
    file.seek(at)
    data = file.read(n)
    if len(data) != n:
        raise ValueError("the archive ends too early")
    return data


def members(file: BinaryIO) -> dict[str, Member]:
    """The archive's members by name. Raises ValueError for a file without a ZIP directory."""
    file.seek(0, 2)
    length = file.tell()
    tail_at = max(0, length - 22 - 65_535)  # the end record may be followed by a comment
    tail = _read(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or size == 0xFFFFFFFF or start == 0xFFFFFFFF:
        magic, at = struct.unpack("<4s4xQ4x", _read(file, tail_at + end - 20, 20))
        if magic != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator found")
        count, size, start = struct.unpack_from("<QQQ", _read(file, at, 56), 32)
    directory, at, found = _read(file, start, size), 0, {}
    for _ in range(count):
        magic, method, packed, plain, name_n, extra_n, comment_n, header = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, at)
        if magic != b"PK\x01\x02":
            raise ValueError("broken ZIP directory")
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that don't fit in 32 bits
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + n :]
        found[name] = Member(name, method, packed, header)
        at += 46 + name_n + extra_n + comment_n
    return found


def data_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin. Raises ValueError if it is compressed."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed, so its parts can't be read alone")
    magic, name_n, extra_n = struct.unpack("<4s22xHH", _read(file, member.header, 30))
    if magic != b"PK\x03\x04":
        raise ValueError(f"no member at the place of {member.name}")
    return member.header + 30 + name_n + extra_n
