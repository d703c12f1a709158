"""WARC bundles: round trip, single records by their index, and revisits."""

import hashlib
import io

import zstandard
from made_texts import prose

from basketlens.llm import warc

SCHEMA = "page_id long, url string, html string, bundle long, size long, refers_to long"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, 7, 7, 7) for i, u, h in rows], SCHEMA)


def test_records_equal_pages(spark):
    large, other = prose(1, 400), "é" * 500
    rows = [(1, "http://a", large), (2, None, large), (9, "http://b", large), (3, "x\r\ny", None), (4, "u", ""),
            (5, "u", "small"), (6, "u", "small"), (7, "u", other), (8, "u", other), (10, "u", "é" * 499)]
    got = {r["page_id"]: r for r in warc.records(warc.bundles(pages(spark, rows))).collect()}
    keeper = {1: 9, 2: 9, 7: 8}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["refers_to"] == keeper.get(page_id)
        assert r["record_type"] == ("revisit" if page_id in keeper else "response")


def test_frames_are_independent_and_seekable(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 9000)
    html = {i: prose(i, 150) for i in range(60)}
    archive = warc.bundles(pages(spark, [(i, f"http://h/{i}", h) for i, h in html.items()])).collect()
    seen = set()
    for bundle in archive:
        content = bytes(bundle["content"])
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
        assert whole.count(b"WARC/1.1\r\n") == len(bundle["records"])
        for place in bundle["records"]:
            head, block = warc.read_record(content, place["frame"], place["offset"])
            assert block.decode() == html[place["page_id"]]
            seen.add(place["page_id"])
    assert seen == set(html) and len(archive) > 1


def test_rows_without_id_and_repeated_rows(spark):
    large = prose(2, 300)
    got = warc.records(warc.bundles(pages(spark, [(None, None, large), (1, "u", large), (1, "u", large)]))).collect()
    assert [(r["page_id"], r["record_type"]) for r in sorted(got, key=str)].count((1, "response")) == 2
    assert sum(r["page_id"] is None for r in got) == 1


def test_empty_table(spark):
    assert warc.records(warc.bundles(pages(spark, []))).collect() == []
