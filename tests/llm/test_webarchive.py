"""Web archives: written and read back, and ZIP files of other makers. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from strideflow.llm import webarchive

PAGES = "page_id long, url string, html string, payload string"
DATE = "2026-01-31T12:00:00Z"
LONG = "é<p>" * 700_000


def _digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least,limit", [(0, 1 << 28), (5, 2000)])
def test_records_read_back(spark, least, limit):
    rows = [(k, f"http://a.org/{k}", f"<p>{k % 7} ä</p>") for k in range(40)]
    rows += [(50, None, None), (51, "", ""), (52, "http://a.org/x\r\nWARC-Type: odd", "WARC/1.1\r\n\r\nHTTP"), (53, "u v", LONG), (54, "u", "dup"),
             (54, "u", "dup"), (None, "n", "<p>3 ä</p>"), (None, "n", "alone")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], PAGES).repartition(3)
    archives = webarchive.write_archives(pages, DATE, least, limit)
    assert (archives.count() > 3) == (limit < 1 << 20)
    places = webarchive.archive_records(archives)
    assert places.count() == len(rows)
    got = webarchive.read_records(places).select("*", webarchive.page_of("record_id").alias("page"), webarchive.page_of("refers_to").alias("to")).collect()
    want = []
    for page, url, html in rows:
        data = (html or "").encode()
        newest = max((i for i, _, h in rows if i is not None and (h or "").encode() == data), default=None)
        to = newest if len(data) >= least and newest != page else None
        want.append((page, len(data), _digest(data), "response" if to is None else "revisit", to))
        if to is None:
            assert data in {bytes(r["payload"]) for r in got if r["page"] == page and r["payload"] is not None}
    order = lambda rows: sorted(rows, key=repr)
    assert order((r["page"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["to"]) for r in got) == order(want)
    assert all(r["intact"] is (True if r["record_type"] == "response" else None) for r in got)


def test_chosen_records_are_read_alone(spark):
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", str(k), None) for k in range(20)], PAGES)
    places = webarchive.archive_records(webarchive.write_archives(pages, DATE)).where("url like '%/7'")
    assert [bytes(r["payload"]) for r in webarchive.read_records(places).collect()] == [b"7"]


def test_zip64_directory_is_read():
    """Offsets beyond 4 GB are marked in the directory and given in its 64-bit fields."""
    sink = io.BytesIO(b"#!stub\n")
    sink.seek(0, 2)
    with zipfile.ZipFile(sink, "a") as packed:
        packed.writestr("a/stored", b"first")
        packed.writestr(zipfile.ZipInfo("ü"), b"second " * 9, zipfile.ZIP_DEFLATED)
        packed.comment = b"PK\x05\x06 in a comment"
        limit, zipfile.ZIP64_LIMIT = zipfile.ZIP64_LIMIT, -1
        try:
            packed.close()
        finally:
            zipfile.ZIP64_LIMIT = limit
    assert b"PK\x06\x06" in sink.getvalue()
    source = pa.PythonFile(io.BytesIO(sink.getvalue()), "r")
    first, second = webarchive.zip_members(source)
    assert (first.name, second.name, first.stored, second.stored) == ("a/stored", "ü", True, False)
    assert source.read_at(first.size, first.start) == b"first"


def test_archives_without_index_are_scanned(spark, tmp_path):
    record = lambda text: gzip.compress(
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: {19 + len(text)}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n{text}\r\n\r\n".encode())
    with zipfile.ZipFile(tmp_path / "plain.zip", "w") as packed:
        packed.writestr("archive/x.warc.gz", record("one") + record("two") + record("x" * 3_000_000))
        packed.writestr("notes.txt", "ignored")
    archives = spark.createDataFrame([(f"file://{tmp_path}/plain.zip",)], "path string")
    got = webarchive.read_records(webarchive.archive_records(archives)).collect()
    assert sorted(len(r["payload"]) for r in got) == [3, 3, 3_000_000] and {r["intact"] for r in got} == {None}


def test_no_pages_give_no_archives(spark):
    archives = webarchive.write_archives(spark.createDataFrame([], PAGES), DATE)
    assert archives.count() == 0 and webarchive.read_records(webarchive.archive_records(archives)).count() == 0
