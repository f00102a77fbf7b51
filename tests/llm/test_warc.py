"""WARC archives: an exact round trip over pages made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from riskloom.llm import warc

# Made-up pages; some hold records of their own.
TRAP = "x" + warc.RECORD_END + "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def _pages():
    rng = random.Random(4)
    html = [None, "", "é😀", TRAP, TRAP * 3, "WARC/1.", "ends WARC/1.0\r\n", "\r\n\r\n", "same", "same", "same"]
    html += [rng.choice(["a", "ü", "WARC/1.", "\r\n"]) * rng.randint(1, 900) for _ in range(120)]
    rng.shuffle(html)
    rows = [(i, f"http://own.example/{'WARC/1.0/' * (i % 4)}{i}\r\nX: y", h, "own") for i, h in enumerate(html)]
    return rows + [rows[3]]


def _expected(rows):
    first = {}
    for i, _, h, _ in rows:
        first[h or ""] = min(i, first.get(h or "", i))
    out = []
    for i, _, h, _ in rows:
        data, keep = (h or "").encode(), first[h or ""]
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if i == keep else "revisit", None if i == keep else keep))
    return sorted(out, key=str)


@pytest.mark.parametrize("compression,split", [("gzip", "128m"), ("none", "3k")])
def test_round_trip(spark, tmp_path, compression, split):
    pages = spark.createDataFrame(_pages(), "page_id long, url string, html string, digest string").coalesce(2)
    warc.write_archives(pages, str(tmp_path / "out"), compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = warc.page_records(warc.read_archives(spark, str(tmp_path / "out"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got), key=str) == _expected(_pages())


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).count() == 0


@pytest.mark.parametrize("split", ["128m", "1k"])
def test_a_wrong_length_costs_one_record(spark, tmp_path, split):
    """Archives damaged on purpose: one length too large, one too small, and a record cut off at the end."""
    pages = spark.createDataFrame([(i, "http://own.example", f"page {i} {TRAP if i % 4 == 0 else ''}") for i in range(40)],
                                  "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "out"), compression="none")
    part, = (tmp_path / "out").glob("part-*")
    records = part.read_bytes().split(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:")

    def relength(page: int, by: int) -> None:
        at = next(k for k, r in enumerate(records) if r.startswith(b"%d>" % page))
        head, length = records[at].split(b"msgtype=response\r\nContent-Length: ", 1)
        number, body = length.split(b"\r\n", 1)
        records[at] = head + b"msgtype=response\r\nContent-Length: %d\r\n" % (int(number) + by) + body
    relength(1, 5)
    relength(22, -3)
    data = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:".join(records)
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc").write_bytes(data[:-9])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = warc.read_archives(spark, str(tmp_path / "damaged")).cache()
        assert sorted(r.page_id for r in warc.page_records(records).collect()) == [i for i in range(39) if i not in (1, 22)]
        wrong = [r.header.split("urn:page:")[1].split(">")[0] for r in records.where("not sound").collect()]
        assert sorted(wrong) == ["1", "22", "39"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
