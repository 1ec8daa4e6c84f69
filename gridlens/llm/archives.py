"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file opens with a block that names its version; the version fixes the fields of the one header line before each
document, whose last field is the document's length.  Each document becomes a WARC record with an identifier, timestamp, type and
digests of its own.  Of documents with equal payloads, the last fetched is kept whole; the others become revisit records that
refer to it.  Archives are read and written by Spark, so they can lie in any file system that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import written

# Fields of an ARC header line by version; the address comes first and may hold spaces.
ARC_FIELDS = {
    1: ["url", "ip", "date", "content_type", "length"],
    2: ["url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MOST_BROADCAST_REVISITS = 1_000_000
FETCH_SCHEMA = "archive string, position bigint, fetch_id bigint, record_id string, payload_digest string"
RECORD_SCHEMA = ("record_type string, record_id string, fetch_id bigint, target_uri string, date string, "
                 "payload_bytes bigint, payload_digest string, refers_to string, payload binary")


class Fetched(NamedTuple):
    """One archived document; ``head`` is its HTTP header, empty if it has none."""

    position: int
    url: str
    ip: str
    date: str
    content_type: str
    head: bytes
    payload: bytes

    @property
    def digest(self) -> str:
        return sha1(self.payload)

    @property
    def record_id(self) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.url} {self.date} {self.digest} {self.head!r}')}>"


def sha1(data: bytes) -> str:
    """SHA-1 as bare upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain(content: bytes) -> bytes:
    """An archive's bytes, unpacked if it is compressed, member by member or whole."""
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def header_value(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def read_arc(data: bytes) -> Iterator[Fetched]:
    """Documents of an ARC file.  A line that is no header of the file's version is skipped, as is a cut-off document."""
    fields, at = ARC_FIELDS[1], 0
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            return
        position, line, at = at, data[at:end].rstrip(b"\r"), end + 1
        if line.startswith(b"filedesc://"):
            # The version block's own line always has the first version's fields.
            size = line.rsplit(b" ", 1)[-1]
            block = data[at:at + int(size)] if size.isdigit() else b""
            fields = ARC_FIELDS.get(int(block[:1]) if block[:1].isdigit() else 1, ARC_FIELDS[1])
            at += len(block)
            continue
        values = line.rsplit(b" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit() or at + int(values[-1]) > len(data):
            continue
        named = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        content = data[at:at + int(values[-1])]
        at += len(content)
        head, gap, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
        yield Fetched(position, named["url"], named["ip"], named["date"], named["content_type"], head + gap, payload)


def _warc_date(date: str) -> str:
    """``yyyyMMddHHmmss`` (padded if shorter) as an ISO timestamp."""
    d = date[:14] + "19700101000000"[len(date[:14]):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def convert(fetched: Fetched, refers_to: str | None) -> bytes:
    """The WARC record of an archived document; a revisit record if its payload is kept elsewhere."""
    kind = "revisit" if refers_to else "response" if fetched.head else "resource"
    block = fetched.head if refers_to else fetched.head + fetched.payload
    headers = [("WARC-Type", kind), ("WARC-Record-ID", fetched.record_id), ("WARC-Date", _warc_date(fetched.date)),
               ("WARC-Target-URI", fetched.url), ("WARC-IP-Address", fetched.ip),
               ("WARC-Payload-Digest", f"sha1:{fetched.digest}"), ("WARC-Block-Digest", f"sha1:{sha1(block)}"),
               ("X-Payload-Length", str(len(fetched.payload)))]
    if refers_to:
        headers += [("WARC-Refers-To", refers_to), ("WARC-Profile", REVISIT_PROFILE)]
    headers.append(("Content-Type", "application/http; msgtype=response" if fetched.head else fetched.content_type))
    return warc_record(headers, block)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each WARC record, found by the declared lengths."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        pairs = (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in pairs}
        start = end + 4
        stop = start + int(headers.get("content-length", 0))
        yield headers, data[start:stop]
        at = data.find(b"WARC/", stop)


def _fetch_id(head: bytes, header: str) -> int:
    value = header_value(head, header) or ""
    return int(value) if value.isascii() and value.isdigit() else -1


def _list_fetches(id_header: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = [(path.as_py(), f.position, _fetch_id(f.head, id_header), f.record_id, f.digest)
                        for f in read_arc(plain(content.as_py()))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["archive", "position", "fetch_id", "record_id", "payload_digest"])
    return run


def _convert_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, revisits in zip(batch.column(0), batch.column(1)):
            kept = {r["position"]: r["kept"] for r in revisits.as_py() or []}
            records = [warc_record([("WARC-Type", "warcinfo"), ("Content-Type", "application/warc-fields")],
                                   b"software: gridlens\r\nformat: WARC File Format 1.1\r\n")]
            size = 0
            for fetched in read_arc(plain(content.as_py())):
                records.append(convert(fetched, kept.get(fetched.position)))
                size += len(records[-1])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])


def write_lines(records: DataFrame, path: str) -> None:
    """Write a binary column as compressed archives; each record gets a final line feed."""
    records.select(F.col(records.columns[0]).cast("string").alias("value")).write.option("compression", "gzip").text(path)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def convert_arc_archives(spark: SparkSession, source: str, target: str, id_header: str = "X-Fetch-Id") -> None:
    """Convert all ARC files in the folder ``source`` to WARC files in the new folder ``target``.

    ``id_header`` names the HTTP header with the crawler's number of the fetch; of equal payloads (empty ones too) the highest is
    kept whole, ties by place.  One archive is handled at a time by a task, so its size should fit an executor's memory.
    Without any archive, the target is an empty folder.
    """
    files = _archives(spark, source).select("path", "content")
    fetches = written(files.mapInArrow(_list_fetches(id_header), FETCH_SCHEMA), "fetches")
    kept = fetches.groupBy("payload_digest").agg(
        F.max(F.struct("fetch_id", "archive", "position", "record_id")).alias("k"), F.count("*").alias("n")).where("n > 1")
    revisits = (fetches.join(kept, "payload_digest")
                .where((F.col("archive") != F.col("k.archive")) | (F.col("position") != F.col("k.position")))
                .select("archive", F.struct("position", F.col("k.record_id").alias("kept")).alias("r")))
    by_archive = written(revisits.groupBy("archive").agg(F.collect_list("r").alias("revisits")), "revisits")
    if (by_archive.agg(F.sum(F.size("revisits"))).first()[0] or 0) <= MOST_BROADCAST_REVISITS:
        by_archive = F.broadcast(by_archive)
    paired = files.join(by_archive, files["path"] == by_archive["archive"], "left").select("content", "revisits")
    write_lines(paired.mapInArrow(_convert_archives, "record binary"), target)


def _read_records(id_header: str, with_payload: bool):
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in read_warc(plain(content.as_py())):
                    if headers.get("warc-type") not in ("response", "resource", "revisit"):
                        continue
                    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    revisit = headers["warc-type"] == "revisit"
                    rows.append((headers["warc-type"], headers.get("warc-record-id"), _fetch_id(head, id_header),
                                 headers.get("warc-target-uri"), headers.get("warc-date"),
                                 int(headers.get("x-payload-length", 0)) if revisit else len(payload),
                                 headers.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else sha1(payload),
                                 headers.get("warc-refers-to"), payload if with_payload and not revisit else None))
                columns = zip(*rows) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)
    return run


def read_warc_archives(spark: SparkSession, path: str, id_header: str = "X-Fetch-Id", with_payload: bool = True) -> DataFrame:
    """One row per response, resource or revisit record of all WARC files in a folder.

    A response's payload length and digest are taken from the payload itself, a revisit's from its headers.
    """
    return _archives(spark, path).select("content").mapInArrow(_read_records(id_header, with_payload), RECORD_SCHEMA)


def archived_pages(records: DataFrame) -> DataFrame:
    """Fetches with their payload's length and digest, record type, and the fetch that a revisit refers to."""
    whole = records.where("record_type <> 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("fetch_id").alias("kept"))
    return records.join(whole, "refers_to", "left").select(
        "fetch_id", "payload_bytes", "payload_digest", "record_type", F.col("kept").alias("refers_to"))
