"""WARC archives: round trips, and reading in ranges of any size. All pages are made up for the tests."""

from __future__ import annotations

import random
import tempfile
from hashlib import sha256

import pytest

from paysift.llm import warc

PAGES = "page_id long, url string, html string, digest string, type string"


def test_archived_pages_round_trip(spark):
    long = "<p>é 🙂</p>\r\n\r\n" * 20
    texts = [long, "short", None, "", long, "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "WARC/1.1\r\n\r\n" * 30, long]
    rows = [(50 - k, None if k == 2 else f"http://a.example/{k} \r\nX: é", text, "clash", None) for k, text in enumerate(texts)]
    got = warc.archived(spark.createDataFrame(rows, PAGES).repartition(3), tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    want = []
    for page_id, _, text, *_ in rows:
        payload = (text or "").encode()
        first = min(row[0] for row in rows if (row[2] or "").encode() == payload)
        again = len(payload) >= 100 and first != page_id
        want.append((page_id, len(payload), sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(row.record_type == "revisit" for row in got) == 3
    empty = spark.createDataFrame([], PAGES)
    assert warc.archived(empty, tempfile.mkdtemp(prefix="run-", dir="/tmp")).count() == 0


@pytest.mark.parametrize("split", [97, 5000, 70_000, 1 << 30])
def test_each_record_is_read_once_whatever_the_ranges(spark, split):
    draw = random.Random(3)
    inner = b"".join(warc.member(k, "http://inner.example", draw.randbytes(900), "", None, "") for k in range(90))
    payloads = [b"<html>", inner, draw.randbytes(3000), warc.MAGIC * 50, b"", inner[:-5]]
    members = [warc.member(k, f"http://a.example/{k}", payload, "", None, "") for k, payload in enumerate(payloads)]
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/a.warc.gz"
    with open(path, "wb") as out:
        size = out.write(b"".join(members))
    files = spark.createDataFrame([(path, size), (path, 0)], "path string, bytes long")
    got = sorted(warc.read_archives(files, split).collect(), key=lambda row: row.offset)
    assert [bytes(row.payload) for row in got] == payloads
    assert [row.offset for row in got] == [sum(map(len, members[:k])) for k in range(len(members))]
    assert [row.uri for row in got] == [f"http://a.example/{k}" for k in range(len(members))]
