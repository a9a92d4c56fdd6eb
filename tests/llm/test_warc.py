"""Archives read back exactly as written, and damage is noticed."""

import glob
import hashlib

import pytest
import zstandard

from blotter.llm import warc


def pages():
    html = [None, "", "short", "<p>é😀</p>" * 30, "x" * 99, "y" * 100] + [f"<html><body><p>Page {i % 150}</p>" + "text " * (i % 150)
                                                                   for i in range(400)]
    return [(i * 3 % 1009, None if i % 50 == 1 else f"http://a.org/{i}\r\nX: é", h) for i, h in enumerate(html * 2)]


@pytest.mark.parametrize("rows", [pages(), pages()[:4], []])
def test_round_trip(spark, scratch, rows):
    given = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, size int").repartition(3)
    warc.write_archives(given, f"{scratch}/a")
    found = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(found) == len(rows)
    first, by_id = {}, {r.record_id: r for r in found}
    for i, _, html in rows:
        first[html] = min(i, first.get(html, i))
    for i, _, html in rows:
        payload, got = (html or "").encode(), by_id[f"<urn:page:{i}>"]
        assert (got.payload_bytes, got.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = len(payload) >= 100 and first[html] != i
        assert got.refers_to == (f"<urn:page:{first[html]}>" if again else None)
        assert (got.record_type, got.payload) == (("revisit", b"") if again else ("response", payload))


def test_copies_of_one_page_spread_over_tasks(spark, scratch, monkeypatch):
    """No task of the join gets more than its part of a page that is copied 4,000 times."""
    monkeypatch.setattr(warc, "train_dictionary", lambda pages: None)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pages = spark.range(4_000).selectExpr("id as page_id", "'http://a.org/' as url", "repeat('<p>same</p>', 50) as html")
        warc.write_archives(pages, f"{scratch}/a")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    records = [sum(1 for _ in warc.frames(open(f, "rb").read())) for f in glob.glob(f"{scratch}/a/part-*")]
    assert sum(records) == 4_000 and max(records) < 1_000
    found = warc.read_archives(spark, f"{scratch}/a")
    assert found.where("record_type = 'response'").count() == 1
    assert found.where("refers_to = '<urn:page:0>'").count() == 3_999


def test_archives_are_plain_zstandard(spark, scratch):
    warc.write_archives(spark.createDataFrame(pages(), "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    data = open(glob.glob(f"{scratch}/a/part-*")[0], "rb").read()
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    assert sum(1 for _ in warc.frames(data)) == len(pages())
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.frames(data[:-60]))


def test_wrong_lengths_and_digests_are_refused():
    good = warc.record(1, "http://a", b"abc", 3, hashlib.sha256(b"abc").hexdigest(), None, "2025-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good.replace(b"WARC/1.1", b"WRAC/1.1"), good + b"x"):
        with pytest.raises(ValueError):
            warc.parse(bad)
