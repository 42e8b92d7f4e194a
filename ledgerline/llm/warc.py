"""Writing web pages as WARC files and reading WARC files back, damaged ones included.

The writer makes uncompressed WARC 1.1 files with Spark's text writer: a record is one row,
and the line separator is the blank lines that end a record. Payloads that occur again become
revisit records, which point to the record that holds the payload.

The reader checks each record's length, end and digests, and each gzip member's checksum. Where a
check fails it looks for the next version line or gzip member from which records can be read
again, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize

CRLF = "\r\n"
VERSION = b"WARC/1."
GZIP = b"\x1f\x8b\x08"
#: Bytes that are unpacked at a time, and after which a written file is full.
STEP, FILE_BYTES = 1 << 18, 1 << 27
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters of base 32 as Spark's ``conv`` writes them, and as RFC 4648 does.
CONV_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: What the reader returns. kind is ``record`` or ``gap``; a gap has only its place and length.
RECORDS = "path string, kind string, at long, length long, type string, uri string, headers map<string,string>, payload binary"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32; each ten hex digits make eight characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32)


def records(pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One WARC record per page, as text.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id
    is the response and the others are revisits of it. Smaller payloads are always responses.
    A null payload is an empty one; null ids and urls are written as empty header values. Of
    rows that repeat an id and its payload, all are responses if that id is the largest. All
    records bear the time of the call.
    """
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("url"), html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    # Few payloads recur. Written first, their list has a known size, and Spark sends it to the
    # pages where it is small, rather than shuffling all pages to meet it.
    counted = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    again = materialize(counted.where("n > 1"), "recurring")
    found = rows.join(again, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    urn = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Payload-Length: "), F.octet_length("html").cast("string")),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")),
    ]
    return found.select(F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), payload).alias("value"))


def write_warc(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES, **columns: str) -> None:
    """Write pages as WARC files into the new folder ``path``; see ``records``.

    A task begins a new file when a record would take the present one over ``file_bytes``, so only
    a record that is larger by itself makes a larger file.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = held = 0
        for batch in batches:
            files = []
            for size in pa.compute.binary_length(batch.column(0)).to_pylist():
                if held and held + size > file_bytes:
                    file, held = file + 1, 0
                held += size + 4
                files.append(file)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(files, pa.int32())], names=["value", "file"])

    made = records(pages, **columns).mapInArrow(numbered, "value string, file int")
    made.write.option("lineSep", CRLF * 2).partitionBy("file").text(path)


class Found(NamedTuple):
    kind: str
    at: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None


def as_stated(headers: dict[str, str], block: bytes) -> bool:
    """Whether a record's SHA-1 digests are those of its block. A revisit's payload is elsewhere, and
    that of an HTTP message is only part of its block."""
    stated = [headers.get("warc-block-digest", "")]
    if headers.get("warc-type") != "revisit" and not headers.get("content-type", "").startswith("application/http"):
        stated.append(headers.get("warc-payload-digest", ""))
    stated = {d.partition(":")[2].upper() for d in stated if d.lower().startswith("sha1:")}
    digest = hashlib.sha1(block).digest() if stated else b""
    return stated <= {base64.b32encode(digest).decode(), digest.hex().upper()}


def one_record(data: bytes, at: int) -> Found | None:
    """The record at a place, or None if it is no whole record."""
    if not data.startswith(VERSION, at):
        return None
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None
    lines = data[at:head].split(b"\r\n")[1:]
    if not all(b":" in x for x in lines):
        return None
    headers = {k.decode("latin-1").lower(): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in lines)}
    size = headers.get("content-length", "")
    end = head + 4 + int(size) if size.isascii() and size.isdigit() else len(data) + 1
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[head + 4 : end]
    return Found("record", at, end + 4 - at, headers, block) if as_stated(headers, block) else None


def plain_records(data: bytes) -> Iterator[Found]:
    """Records of an uncompressed file, and the gaps between them."""
    at = good = 0
    while at < len(data):
        found = one_record(data, at)
        if found is None:
            at = data.find(VERSION, at + 1)
            if at < 0:
                break
            continue
        if at > good:
            yield Found("gap", good, at - good)
        yield found
        at = good = at + found.length
    if good < len(data):
        yield Found("gap", good, len(data) - good)


def member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The contents and end of the gzip member at a place, or None if its check fails."""
    unzip, out = zlib.decompressobj(31), []
    while at < len(data) and not unzip.eof:
        step = data[at : at + STEP]
        at += len(step)
        try:
            out.append(unzip.decompress(step))
        except zlib.error:
            return None
    return (b"".join(out), at - len(unzip.unused_data)) if unzip.eof else None


def gzip_records(data: bytes) -> Iterator[Found]:
    """Records of a file of gzip members; places and lengths are those of the members."""
    at = good = 0
    while at < len(data):
        found = member(data, at) if data.startswith(GZIP, at) else None
        if found is None:
            at = data.find(GZIP, at + 1)
            if at < 0:
                break
            continue
        if at > good:
            yield Found("gap", good, at - good)
        for r in plain_records(found[0]):
            yield r._replace(at=at, length=found[1] - at)
        at = good = found[1]
    if good < len(data):
        yield Found("gap", good, len(data) - good)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path`` and the gaps between them, as ``RECORDS``.

    Files that start with a gzip member are read as such, others as plain WARC. A file is one
    row of one task, so files should fit in an executor's memory many times over; the writer's
    do. An empty file gives no rows; one without any whole record gives one gap.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                data, rows = content.as_py(), []
                for r in gzip_records(data) if data.startswith(GZIP) else plain_records(data):
                    h = r.headers
                    rows.append((name.as_py(), r.kind, r.at, r.length, h and h.get("warc-type"), h and h.get("warc-target-uri"), h and list(h.items()), r.payload))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    return files.mapInArrow(read, RECORDS)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [c.split(" ")[0] for c in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)
