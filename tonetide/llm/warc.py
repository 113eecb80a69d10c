"""Web archives (WARC 1.1): one gzip member per record, written and read as streams.

Pages with equal payloads are stored once. The page with the smallest id holds
the payload as a ``response`` record; the others become ``revisit`` records that
name it. The reader decompresses each member step by step, takes the block by its
``Content-Length`` and verifies both digests of every record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.arrow_columns import in_small_batches

FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
_EMPTY_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = """page_id long, url string, payload_bytes long, payload_digest string, record_type string,
refers_to long, payload binary"""


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit stores only the HTTP headers."""
    block = _EMPTY_HTTP + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """Decompressed gzip members of a stream, one after the other."""
    unpacker, parts, raw = zlib.decompressobj(wbits=31), [], b""
    while raw := raw or file.read(READ_BYTES):
        parts.append(unpacker.decompress(raw))
        raw = b""
        if unpacker.eof:
            raw = unpacker.unused_data
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record, checked against its length and block digest."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    size = int(headers["Content-Length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"bad framing of record {headers.get('WARC-Record-ID')}")
    if headers["WARC-Block-Digest"] != f"sha1:{digest(rest[:size])}":
        raise ValueError(f"the block of record {headers['WARC-Record-ID']} does not match its digest")
    return headers, rest[:size]


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Rows of the records of one archive; a revisit has no payload of its own."""
    for member in members(file):
        headers, block = parse(member)
        kind = headers["WARC-Type"]
        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and digest(payload) != stated:
            raise ValueError(f"the payload of record {headers['WARC-Record-ID']} does not match its digest")
        yield {
            "page_id": _page(headers["WARC-Record-ID"]),
            "url": headers["WARC-Target-URI"],
            "payload_bytes": int(headers["X-Payload-Length"]),
            "payload_digest": stated,
            "record_type": kind,
            "refers_to": _page(headers.get("WARC-Refers-To")),
            "payload": payload,
        }


def first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """For each page whose payload an earlier page has: ``page_id`` and that page as ``refers_to``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(payload).alias("key")).where(F.octet_length(payload) >= min_bytes)
    first = keys.groupBy("key").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    return keys.join(first.where("last > refers_to"), "key").where("page_id > refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write every page to archives in a new ``folder`` and return the finished files' paths.

    ``folder`` is a URI or path that all executors share. ``pages`` has ``page_id``
    (unique), ``url`` and ``html``; null html is an empty payload. Each attempt of
    a task writes files of its own, and only those of finished tasks are listed.
    """
    rows = pages.select("page_id", "url", "html").join(first_copies(pages, min_bytes), "page_id", "left")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        file, room = None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if room <= 0:
                    if file:
                        file.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    file, room = store.open_output_stream(f"{base}/{name}", compression=None), FILE_BYTES
                    yield pa.RecordBatch.from_pydict({"name": [name]})
                room -= file.write(record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"]))
        if file:
            file.close()

    in_small_batches(rows).mapInArrow(write, "name string").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema("name string").parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives that :func:`write_archives` lists in ``folder``, one stream for each file."""
    names = spark.read.schema("name string").parquet(f"{folder}/index")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                    rows, size = [], 0
                    for row in read_records(file):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size > READ_BYTES or len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    return names.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(read, RECORD_SCHEMA)


ARROW_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)
