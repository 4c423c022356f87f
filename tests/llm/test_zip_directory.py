"""Reading ZIP directories, with 64-bit fields and comments."""

import io
import struct
import zipfile

import pytest

from corrgraph.llm.zip_directory import data_start, members


def test_finds_stored_members_behind_a_comment():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("a/b", b"hello")
        archive.writestr("c", b"x" * 1000, zipfile.ZIP_DEFLATED)
        archive.comment = b"PK and more"
    found = members(file)
    file.seek(data_start(file, found["a/b"]))
    assert file.read(found["a/b"].size) == b"hello"
    with pytest.raises(ValueError, match="compressed"):
        data_start(file, found["c"])


def test_reads_zip64_directories():
    name, data = b"big", b"payload"
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, 7, 7, 3, 0) + name + data
    extra = struct.pack("<2H3Q", 1, 24, 7, 7, 0)
    central = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, 3, len(extra), 0, 0, 0, 0, 2**32 - 1)
    central += name + extra
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(central), len(local))
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(central), 1)
    end = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 65535, 65535, 2**32 - 1, 2**32 - 1, 0)
    file = io.BytesIO(local + central + end64 + locator + end)
    member = members(file)["big"]
    file.seek(data_start(file, member))
    assert file.read(member.size) == data


def test_refuses_other_files():
    with pytest.raises(ValueError, match="no ZIP directory"):
        members(io.BytesIO(b"plain text"))
