"""WARC archives and URL verdicts of small made-up pages."""

from __future__ import annotations

import gzip
import random
import re
import time

from pyspark.sql import functions as F

from spikeweave.llm import url_filter, warc
from spikeweave.session import new_run_dir


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", b"same"), (2, None, b"same"), (3, "http://b/\n", b"\r\n\r\nWARC/1.1"), (4, "x", None), (5, "y", b""),
            (None, "z", b"same"), (6, "long", bytes(range(256)) * 2000), (7, "u", b"same"), (7, "u", b"same")]
    pages = spark.createDataFrame(rows, "key long, url string, payload binary").withColumn("refers_to", F.lit("x"))
    folder = new_run_dir(spark, "archives")
    manifest = warc.write_archives(pages, folder, file_bytes=600).collect()
    assert sum(r["records"] for r in manifest) == len(rows) and len({r["name"] for r in manifest}) == len(manifest)
    assert all(gzip.open(r["name"]).read(8) == b"WARC/1.1" for r in manifest)
    got = sorted(((r["key"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"])
                  for r in warc.read_archives(spark, folder).collect()), key=repr)
    refers = {1: 7, 2: 7, 4: 5}
    want = [(k or 0, "revisit" if k in refers else "response", refers.get(k), len(p or b""), warc.payload_digest(p or b""),
             None if k in refers else bytearray(p or b"")) for k, _, p in rows]
    assert got == sorted(want, key=repr)
    again = new_run_dir(spark, "archives")
    assert sorted(r["sha256"] for r in warc.write_archives(pages, again, file_bytes=600).collect()) == sorted(r["sha256"] for r in manifest)


def test_no_payload_is_lost_under_a_repeated_key(spark):
    rows = [(1, "a", b"one"), (1, "b", b"two"), (1, "c", b"three"), (2, "d", b"one"), (3, "e", b"three")]
    folder = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "key long, url string, payload binary"), folder)
    got = {r["url"]: (r["refers_to"], r["payload"] and bytes(r["payload"])) for r in warc.read_archives(spark, folder).collect()}
    assert got == {"a": (2, None), "b": (None, b"two"), "c": (3, None), "d": (None, b"one"), "e": (None, b"three")}


def test_words_of_joined_names():
    counts = {"free": 50, "bets": 20, "be": 90, "ts": 1}
    assert url_filter.split_words("freebets", counts, 1000) == ["free", "bets"]
    assert url_filter.split_words("", counts, 1000) == []


def test_verdicts(spark):
    html = "<p>free bets daily news</p><script>var freebets</script>"
    rows = [(1, "http://FreeBets.bad/en/1?x"), (2, "http://freebets.bad/en"), (3, "https://dailynews.good/a#b"), (4, "http://x.freebets.bad/en/good/1"),
            (5, "http://dailynews.org/a"), (6, "http://freebets.org/en/2"), (7, None), (8, "mailto:a"), (1, "http://FreeBets.bad/en/1?x")]
    pages = spark.createDataFrame([(i, u, html, "w") for i, u in rows], "page_id long, url string, html string, words string")
    rules = {"good/": "allow", "bad/en/": "block", "freebets.bad/en/good/": "allow"}
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(1, 9)] == [
        ("freebets.bad", "/en/1", "bad/en/"), ("freebets.bad", "/en", None), ("dailynews.good", "/a", "good/"),
        ("x.freebets.bad", "/en/good/1", "freebets.bad/en/good/"), ("dailynews.org", "/a", None), ("freebets.org", "/en/2", None),
        ("", "", None), ("", "", None)]
    assert [got[i]["verdict"] for i in (1, 3, 4, 5, 6)] == ["block", "allow", "allow", "allow", "block"]
    assert got[6]["words"] == ["free", "bets", "org"]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_markup_goes_in_one_pass():
    rng = random.Random(3)
    plain = re.compile(rb"<script.*?</script>|<style.*?</style>|<[^>]*>", re.S)
    for _ in range(3000):
        page = b"".join(rng.choice([b"<", b">", b"a", b"\n", b"<script", b"</script>", b"<style", b"</style>", b"<p>"]) for _ in range(rng.randint(0, 14)))
        assert url_filter.without_markup(page) == plain.sub(b" ", page), page
    start = time.monotonic()
    for piece in (b"<", b"<script", b"<style>", b"<script></style>"):
        url_filter.without_markup(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_the_fitting_part_of_a_ruled_url_is_no_evidence(spark):
    """Every ruled ``.net`` page is blocked, yet other ``.net`` pages are judged by their own words."""
    html = "<p>free bets daily news</p>"
    urls = [f"http://freebets.net/es/{i}" for i in range(20)] + [f"http://dailynews.com/{i}" for i in range(20)]
    urls += ["http://dailynews.net/1", "http://freebets.org/1"]
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, {"com/": "allow", "net/es/": "block"}).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in (40, 41)] == [(None, "allow"), (None, "block")]
    assert got[40]["words"][:2] == ["daily", "news"]
