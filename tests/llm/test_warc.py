"""Archives read back exactly what was written, and repeated payloads become revisits."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

from sentiflow.llm import warc


def headers(folder: str) -> list[dict[str, str]]:
    """The headers of all records, found by their lengths alone as any reader would."""
    found = []
    for path in Path(folder).glob("*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            found.append(dict(line.split(": ", 1) for line in lines))
            size = int(found[-1]["Content-Length"])
            assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
    return found


def test_odd_pages_round_trip(spark, tmp_path):
    # Made-up pages: equal, empty and null payloads, line ends and separators inside, no id, a repeated row.
    rows = [
        (3, "http://a/", "<p>é</p>\r\n\r\nWARC/1.0\r\n"), (2, None, "<p>é</p>\r\n\r\nWARC/1.0\r\n"), (9, "http://b/\r\nX: 1", None),
        (7, "", ""), (None, "u", "only"), (None, "v", "<p>é</p>\r\n\r\nWARC/1.0\r\n"), (4, "w", "x" * 100_000), (4, "w", "x" * 100_000),
    ]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, offset int")
    folder = f"{tmp_path}/archives"
    index = warc.write_archives(pages, folder)
    records = warc.read_records(index, folder).collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in records)
    assert found == [
        (0, "response", None, 4), (0, "revisit", 2, 23), (2, "response", None, 23), (3, "revisit", 2, 23),
        (4, "response", None, 100_000), (4, "response", None, 100_000), (7, "response", None, 0), (9, "revisit", 7, 0),
    ]
    payloads = {r.page_id: bytes(r.payload) for r in records if r.record_type == "response"}
    assert payloads[2].decode() == rows[1][2] and payloads[4] == b"x" * 100_000
    one = warc.read_records(index.filter("page_id = 2"), folder).collect()
    assert [r.page_id for r in one] == [2]
    heads = headers(folder)
    assert len(heads) == len(rows) == len({h["WARC-Record-ID"] for h in heads})
    for h in heads:
        assert {"WARC-Type", "WARC-Date", "Content-Length", "WARC-Target-URI"} <= h.keys()
        datetime.strptime(h["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
    assert sorted(h["WARC-Refers-To-Target-URI"] for h in heads if h["WARC-Type"] == "revisit") == ["urn:address:unknown"] * 3
    larger = warc.read_records(warc.write_archives(pages, f"{folder}2", least_revisit_bytes=24), f"{folder}2")
    assert larger.filter("record_type = 'revisit'").count() == 0
    assert warc.read_records(warc.write_archives(pages.limit(0), f"{folder}3"), f"{folder}3").count() == 0


def test_sample_pages(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = warc.archive_pages(spark, sf001).collect()
    assert len(found) == len(pages)
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    for r in found:
        assert r.payload_bytes == len(pages[r.page_id])
        leads = first[pages[r.page_id]] == r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if leads else ("revisit", first[pages[r.page_id]]))
        assert warc.base64.b32decode(r.payload_digest) == hashlib.sha1(pages[r.page_id]).digest()
