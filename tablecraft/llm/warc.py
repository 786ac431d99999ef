"""WARC archives of web pages: writing with revisit records, and reading back.

Every record is its own gzip member. The reader goes through an archive in
order: it inflates one member at a time as bytes arrive, frames the record by
its ``Content-Length`` and checks the payload against its digest, so its memory
holds one record and one read buffer. Pages whose payload equals another's are
stored once; the others become revisit records that name it.

Archives are plain files that tasks write and read through ``pyarrow.fs``,
below the shared folder. A task names its archives with a random part, and only
archives named by tasks that succeeded are read, so retried and speculative
tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import stored
from tablecraft.session import work_dir
from tablecraft.tables import load

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
ROWS_OUT = 256

ARCHIVE_SCHEMA = "archive STRING, records BIGINT"
RECORD_SCHEMA = ("page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, "
                 "payload_bytes BIGINT, payload_digest STRING, payload BINARY")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Page(NamedTuple):
    """A page to archive; ``refers_to`` names the page that holds its payload."""

    page_id: int
    url: str | None
    payload: bytes
    refers_to: int | None


def record_uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def header_text(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def encode_record(page: Page, date: str) -> bytes:
    """One gzip member holding the page's response or revisit record."""
    digest = base64.b32encode(hashlib.sha1(page.payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(page.payload)}\r\n\r\n").encode()
    block = http + (page.payload if page.refers_to is None else b"")
    fields = [("WARC-Type", "response" if page.refers_to is None else "revisit"),
              ("WARC-Record-ID", record_uri(page.page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page.url is not None:
        fields.append(("WARC-Target-URI", header_text(page.url)))
    if page.refers_to is not None:
        fields += [("WARC-Refers-To", record_uri(page.refers_to)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(batches: Iterator[pa.RecordBatch], folder: str, date: str,
                   archive_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to archives of about ``archive_bytes`` and name them."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    out, name, records = None, "", 0

    def finished() -> pa.RecordBatch:
        out.close()
        return pa.record_batch([pa.array([name]), pa.array([records], pa.int64())],
                               names=["archive", "records"])

    for batch in batches:
        for row in zip(*(batch.column(i) for i in range(4))):
            if out is None:
                name, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(name, compression=None)
            page_id, url, payload, refers_to = (v.as_py() for v in row)
            out.write(encode_record(Page(page_id, url, payload, refers_to), date))
            records += 1
            if out.tell() >= archive_bytes:
                yield finished()
                out = None
    if out is not None:
        yield finished()


def members(source: BinaryIO) -> Iterator[bytes]:
    """The inflated content of each gzip member, read and inflated piece by piece."""
    data = source.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data or (source.read(READ_BYTES))
        yield b"".join(parts)


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def page_of(uri: str | None) -> int | None:
    return None if uri is None else int(uri.strip("<>").rpartition(":")[2])


def decode_record(record: bytes) -> tuple:
    """Values of ``RECORD_SCHEMA`` for one record; damage raises ``ValueError``."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = fields_of(head)
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: its length is not as declared")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    if kind == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"{fields['warc-record-id']}: its payload does not match its digest")
    return (page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), kind,
            page_of(fields.get("warc-refers-to")), int(fields_of(http)["content-length"]),
            digest.hex(), payload if kind == "response" else None)


def read_archives(batches: Iterator[pa.RecordBatch], folder: str,
                  wanted: list[str]) -> Iterator[pa.RecordBatch]:
    """The records of the archives named in the rows, a few at a time."""
    store, _ = fs.FileSystem.from_uri(folder)
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    types = dict(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(),
                             pa.string(), pa.binary()]))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = dict(zip(names, zip(*rows)))
        return pa.record_batch([pa.array(columns[n], types[n]) for n in wanted], names=wanted)

    for batch in batches:
        for name in batch.column("archive").to_pylist():
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as source:
                for member in members(source):
                    rows.append(decode_record(member))
                    held += len(member) if "payload" in wanted else 0
                    if len(rows) >= ROWS_OUT or held >= 16 * READ_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)


def payload_key(payload: Column) -> list[Column]:
    """What two payloads must share to count as equal: SHA-1, a second hash and length."""
    return [F.sha1(payload).alias("sha1"), F.xxhash64(payload).alias("xx"),
            F.length(payload).alias("bytes")]


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  archive_bytes: int = ARCHIVE_BYTES, date: datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; returns the archives' names.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the largest id is stored as a response (each of them, if the id
    repeats) and the others revisit it. A NULL html is an empty payload, a NULL
    url leaves its header out. Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"),
                        F.col(url_col).alias("url"), payload.alias("payload"))
    keyed = rows.select("*", *payload_key(F.col("payload")))
    holders = (keyed.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1", "xx", "bytes")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    # Few pages recur, so the holders are small; Spark shuffles and splits if not.
    planned = (keyed.join(stored(holders, "holders"), ["sha1", "xx", "bytes"], "left")
               .select("page_id", "url", "payload",
                       F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
                       .alias("refers_to")))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(planned.mapInArrow(
        lambda b: write_archives(b, folder, stamp, archive_bytes), ARCHIVE_SCHEMA), "archives")


def read_pages(archives: DataFrame, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records of ``archives``, one row each; a damaged record fails the job.

    Columns are those of ``RECORD_SCHEMA``. ``payload`` is NULL for a revisit:
    the record that it refers to holds the bytes.
    """
    fields = [part.split() for part in RECORD_SCHEMA.split(", ")]
    wanted = columns or [name for name, _ in fields]
    schema = ", ".join(f"{name} {dict(fields)[name]}" for name in wanted)
    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(lambda b: read_archives(b, folder, wanted), schema)


def archived_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and report every record as read back."""
    folder = work_dir(spark, "warc")
    archives = archive_pages(load(spark, data_dir, "pages"), folder)
    return read_pages(archives, folder, ["page_id", "payload_bytes", "payload_digest",
                                         "record_type", "refers_to"])
