"""Web archives against the pages they were written from."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from ossmill.llm import web_archive

DATE = "2026-07-01T00:00:00Z"


def _expected(rows):
    """Plain Python: page id, payload and the largest id of equal payloads."""
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    largest = {}
    for i, payload in payloads:
        if i is not None and len(payload) >= web_archive.SHARED_BYTES:
            largest[payload] = max(i, largest.get(payload, i))
    out = []
    for i, payload in payloads:
        first = largest.get(payload, i)
        out.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if first == i else "revisit", None if first == i else first))
    return sorted(out, key=str)


def test_report_equals_plain_python(spark):
    copy, near = "é" * 600, "é" * 600 + "."
    rows = [(1, "http://a.example.com/x", copy), (5, "http://A.example.com/x", copy), (3, None, copy), (4, "no scheme", near), (6, "", ""),
            (7, "http://b.example.org", None), (8, "http://b.example.org", "x" * 999), (9, "http://b.example.org", "x" * 999),
            (10, "http://a.b/\n\t \u2028?q#f", "y" * 1000), (5, "http://A.example.com/x", copy), (None, "http://n.example", copy), (11, "u://h/%41 é", "<p>\r\n\r\n</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit("own"))
    assert sorted(map(tuple, web_archive.archive_report(pages, DATE).collect()), key=str) == _expected(rows)


def test_no_pages(spark):
    assert web_archive.archive_report(spark.createDataFrame([], "page_id long, url string, html string"), DATE).count() == 0


def test_lookup_finds_captures_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    rows = [(k, f"https://{'abc'[k % 3]}.example.com/{k % 7}", f"page {k}") for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path)
    web_archive.write_index(web_archive.write_archives(pages, folder, DATE), folder)
    wanted = spark.createDataFrame([("http://A.example.com/0",), ("https://c.example.com/5",), ("https://z.example.com/5",)], "url string")
    found = web_archive.read_records(web_archive.find_captures(wanted.select(web_archive.url_key(F.col("url")).alias("key")), folder), folder)
    assert {(int(r.record_id), r.payload.decode()) for r in found.collect()} == {(i, html) for i, url, html in rows if url.endswith(("a.example.com/0", "c.example.com/5"))}


def test_archives_are_gzip_files_of_warc_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x.example/", "a" * 2000), (2, "http://y.example/", "a" * 2000)], "page_id long, url string, html string")
    web_archive.write_archives(pages.coalesce(1), str(tmp_path), DATE).count()
    text = b"".join(gzip.open(f"{tmp_path}/archives/{name}").read() for name in os.listdir(f"{tmp_path}/archives") if name.endswith(".gz")).decode()
    assert text.count("WARC/1.1\r\n") == 2 and text.count("a" * 2000) == 1
    assert "WARC-Refers-To: <urn:page:2>" in text


def test_url_key_reverses_the_host(spark):
    urls = [("https://WWW.Example.com:80/A?b#c",), ("example.org",), (None,), ("",)]
    keys = spark.createDataFrame(urls, "url string").select(web_archive.url_key(F.col("url")))
    assert [r[0] for r in keys.collect()] == ["com:80,example,www)/A?b#c", "org,example)", "", ")"]
