"""WARC archives of web pages: an index with each record's place first, then reads of byte ranges.

Every record is a gzip member of its own, so any record can be read alone.  A page whose payload an
earlier page already has becomes a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.frames import quoted, stored, utf8
from sentiflow.session import fresh_dir

#: Size at which a task starts another archive; most bytes in one read, and between two records read together.
ARCHIVE_BYTES, READ_BYTES, GAP_BYTES = 1 << 30, 8 << 20, 64 << 10
#: Bytes of archives that one task reads back, about.
TASK_BYTES = 128 << 20
#: Stands for the address of pages that have none, since every response must name one.
NO_ADDRESS = "urn:address:unknown"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share, such as file:, hdfs: or s3: ones."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def address(url: str | None) -> str:
    """A page's address as it may stand in a header: without line ends."""
    return "".join((url or "").splitlines()) or NO_ADDRESS


def record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, first_url: str | None, date: str
) -> bytes:
    """One compressed record: the page as an HTTP response, or its headers alone for a revisit.

    Every record has an id of its own, also if pages repeat.  A revisit names its response by address and date; the
    numbers of both pages stand in headers that other readers ignore.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": address(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To-Target-URI": address(first_url) if revisit else None,
        "WARC-Refers-To-Date": date if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Page-Number": page_id,
        "Refers-To-Page-Number": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse(member: bytes) -> tuple:
    """The fields of RECORDS from one compressed record; a damaged payload is an error."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(fields[name]) if name in fields else None
    url = None if fields["WARC-Target-URI"] == NO_ADDRESS else fields["WARC-Target-URI"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), sha1(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    whole = payload if fields["WARC-Type"] == "response" else None
    return number("Page-Number"), url, fields["WARC-Type"], number("Refers-To-Page-Number"), digest, size, whole


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_revisit_bytes: int = 0,
    fetched: datetime | None = None,
) -> DataFrame:
    """Write a record per page into archives under ``folder`` and return their index.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at least
    ``least_revisit_bytes``, the page with the smallest id is the response and others revisit it; rows
    that repeat that id are responses too, and so are pages without an id that equal no other page.
    The index has a row per record: page, url, payload digest, file, offset and length.  A task that
    runs again writes files of new names; the index names only those of the run that counts.
    Records are dated ``fetched``, or now.
    """
    date = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = pages.select(
        quoted(page_id).cast("long").alias("page_id"), quoted(url).alias("url"), F.coalesce(quoted(html), F.lit("")).alias("html")
    ).withColumn("sha", F.sha1(F.col("html").cast("binary")))
    firsts = page.filter(F.octet_length("html") >= least_revisit_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url")
    )
    marked = page.join(firsts.hint("shuffle_hash"), "sha", "left")
    target = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to")

    def write(batches):
        system, root = open_folder(folder)
        system.create_dir(root)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "sha", "refers_to", "first_url")]
            for key, link, sha, refers_to, first_url, payload in zip(*columns, utf8(batch.column("html"))):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(sha)).decode()
                data = record(key, link, payload, digest, refers_to, first_url, date)
                out.write(data)
                rows.append((key, link, digest, name, at, len(data)))
                at += len(data)
            if rows:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                names = ["page_id", "url", "payload_digest", "file", "offset", "length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        if out:
            out.close()

    return stored(marked.select("page_id", "url", "html", "sha", target, "first_url").mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of an index name, neighbours in one read, and check their digests.

    Revisits have no payload of their own; ``payload_bytes`` is the size of the one they refer to.
    """

    def read(batches):
        system, root = open_folder(folder)
        name, file = None, None
        for batch in batches:
            ranges: list[list] = []
            for path, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                last = ranges[-1] if ranges else None
                if last and last[0] == path and start - last[2] <= GAP_BYTES and start + length - last[1] <= READ_BYTES:
                    last[2] = max(last[2], start + length)
                    last[3].append((start, length))
                else:
                    ranges.append([path, start, start + length, [(start, length)]])
            for path, start, end, members in ranges:
                if path != name:
                    name, file = path, system.open_input_file(f"{root}/{path}")
                data = file.read_at(end - start, start)
                rows = [parse(data[a - start : a - start + length]) for a, length in members]
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
                names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    # Spark would size the tasks by the index, which is small, not by the records that it names.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(math.ceil(size / TASK_BYTES), index.sparkSession.sparkContext.defaultParallelism)
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each record as read back from the archives.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    folder = fresh_dir(spark, "archives")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
