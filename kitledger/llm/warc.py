"""WARC archives: a writer with revisit records and a splittable reader.

Archives are gzip files with one member per record, so a reader can start at
any record.  The reader deals out byte ranges: a task looks for gzip magic in
its range, accepts a candidate only if it inflates to a WARC header, and reads
every record that starts in its range, also when it ends behind it.

Tasks open archives with pyarrow's file systems (shared folder, HDFS, S3, GCS).
A task's archive counts only once its name stands in the manifest, which Spark
writes; files of tasks that were lost or run twice are never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.llm.tables import keep
from kitledger.session import scratch_path
from kitledger.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
TASK_RANGES = 32  # ranges that a task reads once every core has some
MOST_TASKS = 20_000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
ID_PREFIX = "urn:page:"

MANIFEST_SCHEMA = "path string, length long, records long"
RECORD_SCHEMA = ("path string, offset long, record_id string, record_type string, target_uri string, "
                 "payload_digest string, payload_bytes long, refers_to string, intact boolean, payload binary")


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith(("/", "file:")):
        return pafs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return pafs.FileSystem.from_uri(path)


def _header(name: str, value: str | None) -> bytes:
    """A header line; control characters in the value are percent-encoded so that it stays one line."""
    if value is None:
        return b""
    return f"{name}: {re.sub('[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}\r\n".encode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [b"WARC/1.1\r\n", _header("WARC-Type", "response" if refers_to is None else "revisit"),
             _header("WARC-Record-ID", f"<{record_id}>"), _header("WARC-Date", date), _header("WARC-Target-URI", url),
             _header("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        lines += [_header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                  _header("WARC-Refers-To", f"<{refers_to}>")]
    lines += [b"Content-Type: application/http; msgtype=response\r\n", b"Content-Length: %d\r\n\r\n" % len(block)]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"".join(lines) + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    """Write (id, url, payload, refers_to) rows to archives of at most about ``ARCHIVE_BYTES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = open_store(folder)
        name, out, length, records = "", None, 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length], "records": [records]})

        for batch in batches:
            for row in range(batch.num_rows):
                page, url, payload, refers = (column[row].as_py() for column in batch.columns)
                if out is None:
                    name, length, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{inside}/{name}", compression=None)
                member = record(ID_PREFIX + ("" if page is None else str(page)), url, (payload or "").encode(),
                                None if refers is None else ID_PREFIX + str(refers), date)
                out.write(member)
                length, records = length + len(member), records + 1
                if length >= ARCHIVE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()
    return run


def write_warc(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the manifest (path, length, records).

    Of records with equal payloads of at least ``least_revisit_bytes`` bytes,
    the one with the largest page_id holds the payload and the others revisit
    it.  Null html is an empty payload.  Repeated rows of that page all hold
    it, and pages without an id revisit like others.
    """
    store, inside = open_store(folder)
    store.create_dir(inside, recursive=True)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    shared = (rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
              .where("copies > 1 and holder is not null").drop("copies"))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return keep(rows.mapInArrow(_write(folder, date), MANIFEST_SCHEMA), "manifest")


def _fields(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        found[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return found


def _length(fields: dict[str, str]) -> int | None:
    """The stated length; None if it is no number."""
    stated = fields.get("content-length", "0")
    return int(stated) if stated.isascii() and stated.isdigit() else None


def parse_record(data: bytes, with_payload: bool) -> dict | None:
    """The fields of an inflated record, or None if it is not a WARC record.

    A record whose length is no number is not ``intact`` and has no payload,
    digest or payload length, so damaged records can be counted.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not gap:
        return None
    fields = _fields(head)
    size = _length(fields)
    block = rest[:size or 0]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind = fields.get("warc-type")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    actual = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = kind == "revisit"
    length = _length(_fields(http)) if revisit else len(payload)
    strip = lambda value: None if value is None else value.strip("<>")
    return {"record_id": strip(fields.get("warc-record-id")), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "payload_digest": stated if revisit or size is None else actual, "payload_bytes": None if size is None else length,
            "refers_to": strip(fields.get("warc-refers-to")), "intact": size is not None and (revisit or stated in (None, actual)),
            "payload": payload if with_payload and not revisit and size is not None else None}


def range_members(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, inflated bytes) of every record whose gzip member starts in [start, end)."""
    file.seek(start)
    data = file.read(end - start + len(MAGIC) - 1)  # magic may lie across the end
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        inflate = zlib.decompressobj(31)
        member, place = [], at
        try:
            member.append(inflate.decompress(memoryview(data)[at:at + 512]))
            valid = member[0][:5] == b"WARC/"[:len(member[0])] and (len(member[0]) >= 5 or at + 512 >= len(data))
            place = min(at + 512, len(data))
            while valid and not inflate.eof:
                piece = data[place:place + READ_BYTES]
                if not piece:
                    file.seek(start + place)
                    piece = file.read(READ_BYTES)
                    if not piece:
                        valid = False  # the archive ends within the record
                member.append(inflate.decompress(piece))
                place += len(piece)
        except zlib.error:
            valid = False
        if valid and (whole := b"".join(member)).startswith(b"WARC/"):
            yield start + at, whole
            at = data.find(MAGIC, place - len(inflate.unused_data))
        else:
            at = data.find(MAGIC, at + 1)


def _read(with_payload: bool):
    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                        ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("refers_to", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, inside = open_store(part["path"])
                rows, held = [], 0
                with store.open_input_file(inside) as file:
                    for offset, data in range_members(file, part["start"], part["end"]):
                        if fields := parse_record(data, with_payload):
                            rows.append({"path": part["path"], "offset": offset} | fields)
                            held += len(fields["payload"] or b"") + 500
                        if held >= READ_BYTES * 4:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_warc(archives: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of ``archives`` (path, length), read in ranges of ``range_bytes``.

    ``intact`` is false where a payload does not have the digest its header
    states, or where its length is no number.  Bytes that belong to no record
    are passed over.  A task reads many ranges of a large collection.
    """
    ranges = archives.where("length > 0").select(
        "path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {int(range_bytes)}L)")).alias("start"))
    ranges = keep(ranges.select("path", "start", F.least(F.col("start") + range_bytes, F.col("length")).alias("end")), "ranges")
    count, cores = ranges.count(), archives.sparkSession.sparkContext.defaultParallelism
    tasks = min(count, max(4 * cores, count // TASK_RANGES), MOST_TASKS)
    return ranges.repartition(max(1, tasks)).mapInArrow(_read(with_payload), RECORD_SCHEMA)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the ``pages`` table and list its records as read back from the archives."""
    folder = scratch_path(spark, f"warc-{uuid.uuid4().hex}")
    manifest = write_warc(read_table(spark, base, "pages"), folder)
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(ID_PREFIX) + 1}) as bigint)")
    return read_warc(manifest, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", "intact")
