from __future__ import annotations

import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from hirescope.llm import warc
from hirescope.sources.files import work_dir

PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, "http://b.example/", "<p>one</p>"),
    (7, "http://c.example/\r\nx", "<p>one</p>"),
    (3, None, None),
    (4, "http://e.example/", ""),
    (5, "http://f.example/", "naïve\r\n\r\nWARC/1.1\r\n" * 50_000),
    (6, "http://f.example/", "<p>alone</p>"),
    (6, "http://f.example/", "<p>alone</p>"),
    (None, "http://g.example/", "no identifier"),
]


def archive(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.selectExpr("*", "'x' digest", "0 original")
    return warc.write_bundles(warc.mark_repeats(pages, **options), work_dir(spark, "warc-test"))


def test_pages_come_back_from_the_archive(spark):
    read = {(r["page_id"], r["payload_digest"]): r for r in warc.read_pages(archive(spark, PAGES)).collect()}
    largest = {"<p>one</p>": 7, "": 4}
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        r = read[page_id, warc.payload_digest(payload)]
        original = largest.get(html or "", page_id)
        assert r["payload_bytes"] == len(payload)
        assert r["url"] == "".join((url or "").splitlines())
        if original == page_id:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, payload)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", original, None)


def test_every_row_is_archived_and_short_payloads_can_be_kept(spark):
    index = archive(spark, PAGES, min_bytes=5)
    rows = warc.read_pages(index).collect()
    assert len(rows) == len(PAGES)
    assert {r["record_type"] for r in rows if r["payload_bytes"] == 0} == {"response"}
    assert archive(spark, []).count() == 0


def test_bundles_are_plain_zstandard_with_a_seek_table(spark):
    index = archive(spark, PAGES).collect()
    for bundle in {r["bundle"] for r in index}:
        frames = warc.seek_table(bundle)
        assert {r["frame"] for r in index if r["bundle"] == bundle} == {offset for offset, *_ in frames}
        store, path = fs.FileSystem.from_uri(bundle)
        with store.open_input_stream(path, compression=None) as source:
            data = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
        assert len(data) == sum(size for *_, size in frames)
        assert data.startswith(b"WARC/1.1\r\n")


def test_one_record_is_read_from_its_frame(spark):
    rows = warc.read_pages(archive(spark, PAGES).filter("record_id = '<urn:page:6>'").limit(1)).collect()
    assert [r["payload"] for r in rows] == [b"<p>alone</p>"]


def test_reading_is_spread_by_the_size_of_the_archives(spark):
    assert warc.read_tasks(0, 8) == 1
    assert warc.read_tasks(3 * warc.LEAST_READ_BYTES, 8) == 3
    assert warc.read_tasks(100 * warc.LEAST_READ_BYTES, 8) == 8
    assert warc.read_tasks(50 * warc.MOST_READ_BYTES, 8) == 50
    # Random text hardly compresses, so these pages fill several frames.
    pages = spark.range(64).selectExpr("id page_id", "'' url", "randstr(100000, 7) html")
    read = warc.read_pages(warc.write_bundles(warc.mark_repeats(pages), work_dir(spark, "warc-test")))
    tasks = read.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 64
