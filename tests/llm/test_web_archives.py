"""Pages written to WARC archives come back whole."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tidecast.llm.web_archives import page_chunks, read_archives, write_archives

PAGES = [
    (5, "http://a.example/\r\nX: 1", "é" * 5000),
    (3, None, "é" * 5000),
    (3, "http://b.example/", "é" * 5000),
    (7, "http://c.example/", None),
    (8, "http://d.example/", ""),
    (9, "http://e.example/", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"),
    (None, "http://f.example/", "x" * 1000),
]


def sha1(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip_in_chunks(spark, scratch):
    pages = spark.createDataFrame([(*p, "shadow") for p in PAGES], "page_id bigint, url string, html string, sha1 string")
    chunks = page_chunks(pages.repartition(2), chunk_bytes=1000)
    assert chunks.agg(F.max(F.length("chunk"))).first()[0] == 1000
    archives = write_archives(chunks, scratch, archive_bytes=100)
    assert archives.agg(F.sum("records")).first()[0] == len(PAGES) and archives.count() > 2
    records = read_archives(archives, chunk_bytes=999).collect()
    got = sorted((r["record_id"], r["record_type"], r["refers_to"] or "", r["bytes_so_far"], r["digest_so_far"]) for r in records if r["last"])
    assert got == sorted(
        [
            ("3", "response", "", 10_000, sha1("é" * 5000)),
            ("3", "response", "", 10_000, sha1("é" * 5000)),
            ("5", "revisit", "3", 10_000, sha1("é" * 5000)),
            ("7", "response", "", 0, sha1("")),
            ("8", "revisit", "7", 0, sha1("")),
            ("9", "response", "", len(PAGES[5][2]), sha1(PAGES[5][2])),
            ("", "response", "", 1000, sha1("x" * 1000)),
        ]
    )
    assert all(r["payload_digest"] == r["digest_so_far"] for r in records if r["last"])
    ninth = sorted((r["chunk_no"], r["chunk"]) for r in records if r["record_id"] == "9")
    assert b"".join(bytes(c) for _, c in ninth).decode() == PAGES[5][2]
    third = [r for r in records if r["record_id"] == "3"]
    assert max(len(r["chunk"]) for r in third) == 999 and len(third) == 2 * 11


def test_small_payloads_are_stored_again(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id bigint, url string, html string")
    records = read_archives(write_archives(page_chunks(pages, smallest_revisit=3), scratch)).collect()
    assert {(r["record_id"], r["refers_to"]) for r in records} == {("1", None), ("2", None), ("3", None), ("4", "3")}
    assert read_archives(write_archives(page_chunks(pages.limit(0)), scratch)).collect() == []


def test_other_archives_and_cut_ones(spark, scratch):
    body = b"software: test\r\n"
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    whole, cut = os.path.join(scratch, "a.warc"), os.path.join(scratch, "b.warc.gz")
    with open(whole, "wb") as out:
        out.write(record % (len(body), body) * 2)
    with gzip.open(cut, "wb") as out:
        out.write((record % (len(body), body))[:-12])
    paths = spark.createDataFrame([(whole,)], "path string")
    assert [(r["record_id"], bytes(r["chunk"])) for r in read_archives(paths).collect()] == [("urn:uuid:1", body)] * 2
    with pytest.raises(Exception, match="ends early"):
        read_archives(spark.createDataFrame([(cut,)], "path string")).collect()
