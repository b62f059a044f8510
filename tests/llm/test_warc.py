"""Archives written and read back, and the merge of their indexes."""

import base64
import hashlib
import random

from onramp.llm import warc


def test_round_trip_with_revisits(spark):
    body = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    pages = [(3, "http://www.b.example/x", body), (1, "https://B.example:443/x#top", body), (2, "http://a.example", None),
             (4, None, ""), (5, "http://a.example/z", "x" * 300_000), (5, "http://a.example/z", "x" * 300_000)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    rows = warc.capture_history(table).collect()
    assert sorted(r["page_id"] for r in rows) == [1, 2, 3, 4, 5, 5]
    assert all(r["intact"] for r in rows)
    assert [(r["url_key"], r["captured_at"], r["page_id"]) for r in rows] == sorted(
        (r["url_key"], r["captured_at"], r["page_id"]) for r in rows)
    html = {i: (h or "").encode() for i, _, h in pages}
    first = {3: 1, 4: 2}
    for r in rows:
        raw = html[r["page_id"]]
        assert r["payload_bytes"] == len(raw)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r["refers_to"] == first.get(r["page_id"])
        assert r["record_type"] == ("revisit" if r["page_id"] in first else "response")


def test_no_pages(spark):
    assert warc.capture_history(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted((rng.randrange(20), at) for at in range(rng.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)
