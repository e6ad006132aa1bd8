"""WARC round trips, with record starts at every possible place of a byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from kitledger.llm import warc
from kitledger.session import scratch_path

PAGES = [(1, "http://a.org/", "<p>one</p>"), (2, None, None), (3, "http://b.org/\r\nX: y", ""), (4, "http://c.org/é", "<p>one</p>"),
         (5, "http://d.org/", "x" * 300_000), (6, "http://e.org/", "é\r\n\r\nWARC/1.1\r\n"), (7, "u", "<p>one</p>"),
         (None, "u", "<p>one</p>"), (8, "u", "<p>two</p>"), (8, "u", "<p>two</p>")]


@pytest.mark.parametrize("least", [0, 1, 11])
def test_round_trip(spark, least):
    pages = spark.createDataFrame([(*row, "other") for row in PAGES], "page_id long, url string, html string, digest string")
    manifest = warc.write_warc(pages.repartition(3), scratch_path(spark, f"warc-test-{least}"), least)
    got = warc.read_warc(manifest, range_bytes=97).collect()
    assert len(got) == len(PAGES) and all(r.intact for r in got)
    text = {page: html or "" for page, _, html in PAGES}
    for r in got:
        page = int(r.record_id.removeprefix(warc.ID_PREFIX) or 7)
        payload = text[page].encode()
        same = [p for p, t in text.items() if p is not None and t == text[page]]
        holds = len(payload) < least or (max(same) == page and r.record_id != warc.ID_PREFIX)
        assert r.record_type == ("response" if holds else "revisit")
        assert r.payload == (payload if holds else None)
        assert r.refers_to == (None if holds else f"{warc.ID_PREFIX}{max(same)}")
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_every_record_belongs_to_one_range():
    # Made-up bytes with gzip magic between the records stand for damaged parts of an archive.
    junk = warc.MAGIC + b"\x00junk" + warc.MAGIC
    records = [warc.record(f"urn:{i}", "u", bytes([65 + i]) * i * 40, None, "2024-01-01T00:00:00Z") for i in range(6)]
    data = junk.join(records) + gzip.compress(b"no record") + records[0]
    for size in (1, 7, 64, 1000, len(data)):
        found = [x for s in range(0, len(data), size)
                 for x, _ in warc.range_members(io.BytesIO(data), s, min(s + size, len(data)))]
        assert len(found) == 7 and found == sorted(set(found))


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_warc(warc.write_warc(pages, scratch_path(spark, "warc-test-empty"))).collect() == []


def test_damaged_length_is_counted_not_fatal():
    whole = gzip.decompress(warc.record("urn:1", "u", b"page", None, "2024-01-01T00:00:00Z"))
    # Made-up damage: the record's own length, which comes first, is no number.
    head, _, rest = whole.partition(b"Content-Length: ")
    damaged = head + b"Content-Length: 1x" + rest[rest.index(b"\r\n"):]
    got = warc.parse_record(damaged, with_payload=True)
    assert got["record_id"] == "urn:1" and not got["intact"] and got["payload"] is None and got["payload_bytes"] is None
    assert warc.parse_record(whole, with_payload=True)["payload"] == b"page"
