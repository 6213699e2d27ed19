"""Web archives: what is written reads back."""

from __future__ import annotations

import base64
import hashlib
import os

from moneytrail.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, file int"


def _digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip_with_odd_rows(spark, scratch):
    pages = [
        (3, "http://a/ b\r\nX: y", "<p>é</p>", "x", 1),
        (1, None, None, "x", 1),
        (2, "http://b", "", "x", 1),
        (9, "http://c", "<p>é</p>", None, None),
        (9, "http://c", "<p>é</p>", None, None),
        (None, "http://d", "<p>é</p>", None, None),
        (5, "http://e", "\r\n\r\nWARC/1.1\r\n" * 50_000, None, None),
    ]
    files = write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/a", roll_bytes=300)
    assert files.count() > 1 and sum(r.records for r in files.collect()) == len(pages)
    found = read_archives(spark, f"{scratch}/a").collect()
    assert len(found) == len(pages)
    said = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found)
    assert said == [(0, "revisit", 3), (1, "response", None), (2, "revisit", 1), (3, "response", None), (5, "response", None), (9, "revisit", 3), (9, "revisit", 3)]
    texts = {page[0]: page[2] or "" for page in pages}
    for r in found:
        assert r.payload_digest == _digest(texts[r.page_id]) and r.payload_bytes == len(texts[r.page_id].encode())
        assert r.payload == (texts[r.page_id] if r.record_type == "response" else None)
    assert {r.url for r in found if r.page_id == 3} == {"http://a/%20b%0D%0AX:%20y"}


def test_short_payloads_may_stay_whole(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/a", least_bytes=3)
    assert sorted((r.page_id, r.refers_to) for r in read_archives(spark, f"{scratch}/a").collect()) == [(1, None), (2, None), (3, None), (4, 3)]


def test_equal_input_gives_equal_files_and_temporary_ones_vanish(spark, scratch):
    pages = spark.range(500).selectExpr("id page_id", "'http://x' url", "repeat(string(id), 100) html")
    files = [[tuple(r) for r in write_archives(pages, f"{scratch}/{x}", roll_bytes=2_000).orderBy("file").collect()] for x in "ab"]
    assert files[0] == files[1] and len(files[0]) > 3
    assert os.listdir(f"{scratch}/a/_temporary") == []
    assert {f[0] for f in files[0]} <= set(os.listdir(f"{scratch}/a"))


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").count() == 0
