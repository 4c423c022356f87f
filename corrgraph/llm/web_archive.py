"""Web pages in WARC records inside ZIP archives, written and read by many tasks.

An archive holds ``archive/data.warc.gz``, in which each record is compressed alone, and
``indexes/records``, the records' places. Both are stored in the ZIP file as they are, so
a reader finds them in the ZIP directory and reads any record by its range of bytes.
Tasks read ranges of records, not whole archives, and nothing is unpacked to disk.

Of pages with equal payloads, one is written in full, as a response. The others are
revisit records, which have the response's HTTP header and refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrgraph.llm.storage import saved
from corrgraph.llm.zip_directory import data_start, members
from corrgraph.session import checkpoint_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/records"
RANGE_BYTES = 4 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, local paths in any of Hadoop's spellings included."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), urlparse(path).path
    return fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    body = http + (payload if refers_to is None else b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` ``(page_id, url, html)`` as archives in ``folder`` and return their paths, ``(archive)``.

    Every page is one record; a null ``html`` is an empty payload. Of equal payloads of ``min_revisit_bytes`` or more,
    the page with the largest ``page_id`` is the response. Rows that repeat a ``page_id`` are judged each by its payload; one
    without ``page_id`` is always a response of its own. ``folder`` must be open to all tasks; without it
    the archives last as long as the session. Each task adds files with new names and replaces none.
    """
    spark = pages.sparkSession
    if folder is None:
        folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = (
        pages.select("page_id", payload.alias("payload"))
        .where(F.octet_length("payload") >= min_revisit_bytes)
        .select("page_id", F.sha2("payload", 256).alias("digest"))
    )
    response = saved(large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = large.join(response, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, places, at = f"{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while first is not None:
                    for row in first.to_pylist():
                        pack = zlib.compressobj(3, wbits=31)
                        record = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"])
                        places.append(at)
                        at += data.write(pack.compress(record) + pack.flush())
                    first = next(batches, None)
            archive.writestr(INDEX, np.array([*places, at], "<i8").tobytes())
        yield pa.record_batch([pa.array([f"{folder}/{name}"])], ["archive"])

    digest = F.when(F.octet_length(payload) >= min_revisit_bytes, F.sha2(payload, 256)).alias("digest")
    rows = pages.select("page_id", F.col("url").cast("string"), "html", digest).join(revisits, ["page_id", "digest"], "left")
    return saved(rows.drop("digest").mapInArrow(write, "archive string"))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of about ``RANGE_BYTES`` of whole records: their archive, first byte, and ends counted from there."""
    for path in (p.as_py() for batch in batches for p in batch["archive"]):
        store, name = _open(path)
        with store.open_input_file(name) as file:
            found = members(file)
            base = data_start(file, found[DATA])
            file.seek(data_start(file, found[INDEX]))
            places = np.frombuffer(file.read(found[INDEX].size), "<i8")
        cuts = np.flatnonzero(np.diff(places // RANGE_BYTES)) + 1
        parts = [p for p in np.split(places, cuts)]
        runs = [np.append(a, b[:1]) for a, b in zip(parts, [*parts[1:], np.zeros(0, "<i8")])]
        runs = [r for r in runs if len(r) > 1]
        yield pa.record_batch(
            [pa.array([path] * len(runs)), pa.array([base + int(r[0]) for r in runs], pa.int64()),
             pa.array([(r[1:] - r[0]).tolist() for r in runs], pa.list_(pa.int64()))],
            ["archive", "start", "ends"],
        )


def _parsed(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    url, refers_to = fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"broken payload in {fields['WARC-Record-ID']}")
    return {
        "page_id": int(page) if (page := fields["WARC-Record-ID"][10:-1]) else None, "url": None if url is None else unquote(url),
        "record_type": fields["WARC-Type"], "refers_to": int(refers_to[10:-1]) if refers_to else None,
        "payload_digest": digest, "payload_bytes": full, "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of ``archives`` ``(archive)``; see ``RECORD``.

    ``payload_digest`` (SHA-1 in hexadecimal) and ``payload_bytes`` are those of the full payload, also for revisits,
    whose ``payload`` is null. Raises ValueError for broken archives and for payloads that don't match their digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in map(str.split, RECORD.split(", "))])
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, name = _open(row["archive"])
            with store.open_input_file(name) as file:
                file.seek(row["start"])
                data = file.read(row["ends"][-1])
            cuts = zip([0, *row["ends"]], row["ends"])
            yield pa.RecordBatch.from_pylist([_parsed(zlib.decompress(data[a:b], 31)) for a, b in cuts], schema)

    ranges = saved(archives.mapInArrow(_ranges, "archive string, start long, ends array<long>"))
    return ranges.repartition("archive", "start").mapInArrow(read, RECORD)
