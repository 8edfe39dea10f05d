"""Archives read back against the pages written. All pages are made up."""

import collections
import gzip
import os
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from adtrail.llm import warc

LONG = "<p>é漢</p>" * 200
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (7, None, LONG), (3, "http://a.example/\r\nWARC-Type: x", "short"),
    (4, "", "short"), (5, "http://a.example/5", None), (6, "http://a.example/é", ""), (8, "u", "x" * 1000), (9, "u", "x" * 1000),
    (10, "u", "y" * 999), (11, "u", "y" * 999), (12, "u", "\r\n\r\nWARC/1.1\r\n" * 100_000), (None, "u", LONG), (13, "u", "z" * 2000), (13, "u", "z" * 2000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('archive')}/pages"
    table = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, digest int")
    warc.write(table.repartition(3), folder)
    return folder


def _expected():
    groups = collections.defaultdict(list)
    for page_id, _, html in PAGES:
        groups[html or ""].append(page_id or 0)
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        kept = max(groups[html or ""]) if len(payload) >= 1000 else page_id
        rows.append((page_id, len(payload), sha1(payload).hexdigest(), *(("response", None) if kept == page_id else ("revisit", kept))))
    return sorted(rows, key=repr)


def test_round_trip(spark, folder):
    rows = warc.read(warc.read_index(spark, folder), folder).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == _expected()
    html = {i: (h or "").encode() for i, _, h in PAGES}
    assert all(bytes(r.payload) == html[r.page_id] if r.record_type == "response" else r.payload is None for r in rows)
    urls = {r.page_id: r.url for r in rows}
    assert urls[7] is None and urls[4] == "" and urls[3] == "http://a.example/%0D%0AWARC-Type:%20x" and urls[6] == "http://a.example/é"


def test_reads_only_selected_records(spark, folder):
    chosen = warc.read_index(spark, folder).where(F.col("page_id").isin(1, 12))
    assert sorted(r.page_id for r in warc.read(chosen, folder).collect()) == [1, 12]
    assert warc.read(chosen.limit(0), folder).count() == 0


def test_archives_are_plain_gzip_files_of_records(folder):
    place = folder.removeprefix("file://") + "/archives"
    text = b"".join(gzip.open(f"{place}/{name}").read() for name in os.listdir(place))
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)


def test_neighbouring_records_are_read_at_once(monkeypatch):
    monkeypatch.setattr(warc, "GAP_BYTES", 10)
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    places = [(0, 20), (20, 20), (50, 20), (81, 5), (86, 30), (300, 500), (800, 1)]
    assert warc.ranges(places) == [[(0, 20), (20, 20), (50, 20)], [(81, 5), (86, 30)], [(300, 500)], [(800, 1)]]


def test_long_archives_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 400)
    table = spark.createDataFrame([(i, "u", str(i)) for i in range(20)], "page_id long, url string, html string").coalesce(1)
    warc.write(table, f"file://{tmp_path}/new")
    index = warc.read_index(spark, f"file://{tmp_path}/new")
    assert index.select("archive").distinct().count() > 3
    assert {bytes(r.payload) for r in warc.read(index, f"file://{tmp_path}/new").collect()} == {str(i).encode() for i in range(20)}


def test_damaged_payloads_are_noticed():
    raw = warc.record(1, "u", b"page", sha1(b"page").digest())
    assert warc.parse(raw)["payload"] == b"page"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(raw.replace(b"\r\n\r\npage", b"\r\n\r\ncage"))


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read(warc.read_index(spark, folder), folder).count() == 0
