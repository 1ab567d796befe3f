"""WARC archives: written from pages, and read back by tasks that each take a byte range.

Each record is a gzip member of its own. A reading task scans its range for gzip's magic bytes and takes
the first candidate that decodes to WARC records; from there on, members follow each other. A task owns
the records that start inside its range, and reads its last one to the end. So large archives are read by
many tasks without an index, and each record once.

Tasks open archives through pyarrow, in any file system that it knows by its URI (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.common import shared_folder

#: Payloads from this size on are stored once, later equal ones as revisits.
LEAST_REVISIT_BYTES = 100
#: Bytes of an archive file before a task begins another, of a range that one task reads, and of one read.
FILE_BYTES, SPLIT_BYTES, READ_BYTES = 1 << 30, 16 << 20, 1 << 16
#: Payload bytes handed to Spark at a time.
BATCH_BYTES = 8 << 20
#: Repeated payloads up to this number are broadcast (40 bytes each); beyond it they are joined in so many shares of each.
BROADCAST_ROWS, SHARES = 500_000, 32
MAGIC = b"\x1f\x8b\x08"
#: Uncompressed parts of a gzip member are at most this long, so an archive inside a payload breaks off there.
STORED_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "path string, offset long, record_id string, type string, uri string, date string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as records: page_id, url, payload, digest and refers_to, the smallest page_id with the same payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = records.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    if repeated.count() <= BROADCAST_ROWS:
        joined = records.join(F.broadcast(repeated), "digest", "left")
    else:  # a payload may hold a large part of all pages
        shares = repeated.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        joined = records.withColumn("share", F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).cast("int")).join(shares, ["digest", "share"], "left").drop("share")
    return joined.withColumn("refers_to", F.when(~F.col("refers_to").eqNullSafe(F.col("page_id")), F.col("refers_to")))


def member(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One record as a gzip member: an HTTP response, or a revisit of an earlier one without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # Blanks and control characters would break the header.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return zlib.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", wbits=31)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to WARC files in a new folder; returns their path and bytes.

    Tasks write files of their own and report them when done. What a lost or repeated task left behind
    is in no report, so it is not read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(f"{root}/archives", recursive=True)
        name, out, size = "", None, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/archives/{name}"]), pa.array([size])], names=["path", "bytes"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/archives/{name}", compression=None)
                size += out.write(member(*(value.as_py() for value in row), date))
                if size >= FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    with_revisits(pages).mapInArrow(write, "path string, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


class Members:
    """The gzip members of a file from a place on, one after another; `at` is where the next one starts."""

    def __init__(self, file: pa.NativeFile, at: int) -> None:
        file.seek(at)
        self.file, self.at, self.rest = file, at, b""

    def next(self) -> bytes | None:
        """The next member's content; None at the file's end. Raises zlib.error if there is no whole member."""
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            data = self.rest or self.file.read(READ_BYTES)
            if not data:
                if parts:
                    raise zlib.error("the file ends inside a member")
                return None
            parts.append(inflate.decompress(data))
            self.rest = inflate.unused_data
            self.at += len(data) - len(self.rest)
        return b"".join(parts)


def starts_records(file: pa.NativeFile, place: int) -> bool:
    """Whether records follow each other from this place on, farther than they could inside a payload."""
    members = Members(file, place)
    try:
        while members.at <= place + STORED_BYTES:
            content = members.next()
            if content is None:
                return members.at > place
            if not content.startswith(b"WARC/"):
                return False
    except zlib.error:
        return False
    return True


def first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record of a byte range starts."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        while found >= 0:
            if starts_records(file, at + found):
                return at + found
            found = data.find(MAGIC, found + 1)
        at += READ_BYTES
    return None


def parse(content: bytes) -> dict:
    """A record's fields and payload. A revisit has no payload, but the size of the one it stands for."""
    def fields(head: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    head, _, block = content.partition(b"\r\n\r\n")
    warc = fields(head)
    size = int(warc["content-length"])
    if len(block) < size:
        raise ValueError(f"record {warc.get('warc-record-id')} ends before its Content-Length")
    payload, http = block[:size], {}
    if warc.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = fields(head)
    revisit = warc.get("warc-type") == "revisit"
    return {
        "record_id": warc.get("warc-record-id"), "type": warc.get("warc-type"), "uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
        "payload_digest": warc.get("warc-payload-digest"), "refers_to": warc.get("warc-refers-to"),
        "payload_bytes": int(http["content-length"]) if revisit and "content-length" in http else len(payload), "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of gzipped WARC files (path, bytes), read in ranges of `split_bytes`.

    Returns path and offset of each record, its id, type, uri, date, payload digest as written, the
    record it refers to, and its payload with size. Files without records give no rows. A member that
    is broken after a range's first record fails the task rather than losing what follows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])
        rows, size = [], 0
        for batch in batches:
            for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end")), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    first = first_record(file, start, end)
                    members = Members(file, end if first is None else first)
                    while (at := members.at) < end and (content := members.next()) is not None:
                        rows.append({"path": path, "offset": at} | parse(content))
                        size += len(content)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    starts = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    return ranges.repartition(max(1, min(ranges.count(), 10_000))).mapInArrow(read, RECORD)


def archived(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages in a new folder and list what the archives hold.

    Returns page_id, payload_bytes, payload_digest, record_type (response or revisit) and refers_to. The
    digest of a response is taken from the payload read back. Null html is an empty payload. Of rows
    that repeat a page_id and payload all are responses if that id is the smallest. Other columns are
    left out. No pages give no rows.
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    def page(column: str) -> Column:
        return F.expr(f"try_cast(nullif(substring({column}, 11, length({column}) - 11), '') as {kind})")

    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", ""))
    return read_archives(write_archives(pages, folder)).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records."""
    return archived(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}")
