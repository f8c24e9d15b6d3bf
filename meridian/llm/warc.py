"""Web archives in WARC format: writing pages with repeated payloads stored once, and reading damaged files.

Each record is a gzip member of its own, so a reader can start at any of them. Spark's text
writer puts the members into files: it commits whole files only, whatever happens to a task, and
works with every storage that Spark does. It ends each row with a separator, here a zero byte, and
a gzip member ends in one anyway, as the highest byte of its length.

The reader checks every record (gzip checksum, version line, headers, length, digests). After a
failed check it searches for the next gzip member or version line at which a valid record starts
and goes on there; the bytes between are reported as a gap. Files without compression are read too.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import pin
from meridian.operators.joins import salted_left_join, small_side

# Shorter payloads are stored again each time: a reference would save little.
REVISIT_BYTES = 1000

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_UNSAFE = re.compile(r"[\x00-\x20\x7f-\x9f]")

RECORD = (
    "file string, start long, end long, problem string, record_type string, record_id string, "
    "refers_to string, uri string, payload_digest string, payload_bytes long, payload binary"
)


# --------------------------------------------------------------------------- writing


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, payload) with digest, length and ``first_id``, the page whose record holds the payload.

    Of equal payloads of ``REVISIT_BYTES`` or more, that of the largest id is kept; ``first_id``
    is null for the page itself, for shorter payloads, and where no page with the payload has an id.
    """
    sized = pages.withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    copies = sized.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
    repeated = pin(copies.agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    few, is_small = small_side(repeated.drop("n"))
    if is_small:
        joined = sized.join(few, "digest", "left")
    else:
        joined = salted_left_join(sized, repeated.drop("n"), "digest", repeated.select("digest", "n"), salt_from=["page_id"])
    return joined.withColumn("first_id", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))


def _sha1(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record_name(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page: dict, date: str) -> bytes:
    """A response record with the page's payload, or a revisit record if ``first_id`` names another page."""
    revisit = page["first_id"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", page["url"]),
        "WARC-Payload-Digest": _sha1(page["digest"]),
        "WARC-Block-Digest": _sha1(hashlib.sha1(block).hexdigest()),
        "WARC-Refers-To": record_name(page["first_id"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, payload) as compressed WARC files into the new folder ``path``.

    A null payload is an empty one. Every row gets a record, repeated rows and rows without an id
    too; repeated rows of the page that holds a payload hold it each.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(len(batch)):
                member = gzip.compress(record_bytes(batch.slice(i, 1).to_pylist()[0], date), 6, mtime=0)
                # From 16 MB on the last byte may not be zero; that of an empty member is.
                member = member if member.endswith(b"\0") else member + _EMPTY_MEMBER
                held.append(member[:-1])
                size += len(member)
                if size > 1 << 20 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["member"])
                    held, size = [], 0

    rows = pages.select("page_id", "url", F.coalesce(F.col("payload"), F.lit(b"")).alias("payload"))
    planned = with_originals(rows).withColumn("payload", F.when(F.col("first_id").isNull(), F.col("payload")))
    columns = planned.select("page_id", "url", "payload", "digest", "payload_bytes", "first_id")
    stored = columns.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
    stored.write.option("lineSep", "\0").text(path)


# --------------------------------------------------------------------------- reading


class Damaged(ValueError):
    """Why no valid record starts at a place."""


def _hex_digest(header: str | None) -> str | None:
    """Lower-case hexadecimal form of a digest header, which may use base 32; None if it is not SHA-1."""
    name, _, value = (header or "").partition(":")
    if name.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` in uncompressed ``data``, and where it ends."""
    version = _VERSION.match(data, at)
    if not version:
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", version.end() - 2)
    if head_end < 0:
        raise Damaged("headers without end")
    headers = _headers(data[version.end() : head_end])
    try:
        end = head_end + 4 + int(headers["content-length"])
        expected = _hex_digest(headers.get("warc-block-digest"))
        payload_digest = _hex_digest(headers.get("warc-payload-digest"))
    except (KeyError, ValueError) as error:
        raise Damaged("unreadable length or digest") from error
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("length does not match")
    block = data[head_end + 4 : end]
    if expected and hashlib.sha1(block).hexdigest() != expected:
        raise Damaged("block digest does not match")
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            length = _headers(http).get("content-length", "")
            size = int(length) if length.isdigit() else None
    if headers.get("warc-type") != "revisit":
        found = hashlib.sha1(payload).hexdigest()
        if payload_digest and found != payload_digest:
            raise Damaged("payload digest does not match")
        payload_digest = found
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "uri": headers.get("warc-target-uri"),
        "payload_digest": payload_digest,
        "payload_bytes": size,
        "payload": payload,
    }, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where the member ends."""
    inflate = zlib.decompressobj(wbits=31)
    parts, place = [], at
    try:
        while not inflate.eof:
            piece = data[place : place + (1 << 20)]
            if not piece:
                raise Damaged("member without end")
            parts.append(inflate.decompress(piece))
            place += len(piece)
    except zlib.error as error:
        raise Damaged("member does not match its checksum") from error
    return b"".join(parts), place - len(inflate.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and its gaps (with ``problem``), in order; start and end are byte places."""
    at, gap, problem = 0, None, None
    while at < len(data):
        found = []
        try:
            if data.startswith(_MEMBER, at):
                content, end = _member(data, at)
                inner = 0
                while inner < len(content):
                    record, inner = parse_record(content, inner)
                    found.append(record)
            else:
                record, end = parse_record(data, at)
                found.append(record)
        except Damaged as damage:
            gap, problem = (at, str(damage)) if gap is None else (gap, problem)
            if not found:  # records before the damage in the same member are still good
                following = _START.search(data, at + 1)
                at = following.start() if following else len(data)
                continue
            yield {"start": gap, "end": end, "problem": problem}
            gap = None
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield from ({"start": at, "end": end, **record} for record in found)
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files under ``path``, and the gaps where a file is damaged.

    A gap has ``problem``, the reason, and only file, start and end besides. For a revisit,
    ``payload_digest`` and ``payload_bytes`` are those of the payload that it refers to, and
    ``payload`` is empty. Without ``payloads`` the column is null. Empty files give no rows.
    A file is read as a whole by one task, so its compressed size has to fit in memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (column.split() for column in RECORD.split(", "))
        ])
        for batch in batches:
            for i in range(len(batch)):
                file, held, size = batch.column(0)[i].as_py(), [], 0
                for row in salvage(batch.column(1)[i].as_py()):
                    size += len(row.get("payload", b"")) + 500
                    held.append({**row, "file": file, "payload": row.get("payload") if payloads else None})
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(read, RECORD)


def archived_pages(records: DataFrame) -> DataFrame:
    """``records`` of written pages by page: page_id, payload_bytes, payload_digest, record_type, refers_to."""

    def page_id(name: str):
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")

    return records.where(F.col("problem").isNull()).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
        F.col("uri").alias("url"),
    )
