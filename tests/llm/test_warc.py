"""WARC archives: exact round trips, framing and damage."""

import base64
import gzip
import hashlib
import io

import pytest

from moodlake.llm import warc
from moodlake.sources.tables import read_table
from tests.conftest import data_root

PAGES = "page_id long, url string, html string, first string, archive string"


def check(spark, pages, folder, least=0):
    rows = {r.page_id: r for r in pages.collect()}
    got = warc.read_archives(warc.write_archives(pages, folder, least)).collect()
    assert sorted(r.page_id for r in got) == sorted(rows)
    first = {}
    for page_id in sorted(rows):
        first.setdefault(rows[page_id].html or "", page_id)
    for r in got:
        payload = (rows[r.page_id].html or "").encode()
        own = first[payload.decode()] if len(payload) >= least else r.page_id
        assert r.intact and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if own == r.page_id else ("revisit", own))
        assert r.payload is None if own != r.page_id else bytes(r.payload) == payload


@pytest.mark.parametrize("least", [0, 5])
def test_odd_pages(spark, scratch, monkeypatch, least):
    htmls = [None, "", "a", "a", "é\r\n\r\nWARC/1.0\r\n", "x" * 3_000_000, "x" * 3_000_000, "é\r\n\r\nWARC/1.0\r\n"]
    rows = [(i * 7 - 9, None if i == 2 else f"http://a.example/ b\r\n{i}é", h, "c", "c") for i, h in enumerate(htmls)]
    check(spark, spark.createDataFrame(rows, PAGES), f"{scratch}/warc", least)


def test_damage_shows():
    good = warc.record(1, "http://a.example", b"payload", 1, "2026-01-01T00:00:00Z")
    stream = io.BytesIO(good + good)
    assert [warc.parse(m)["intact"] for m in warc.members(stream)] == [True, True]
    bad = gzip.compress(gzip.decompress(good).replace(b"payload\r", b"pAyload\r"))
    assert [warc.parse(m)["intact"] for m in warc.members(io.BytesIO(bad))] == [False]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(good[:-9])))


def test_tables(spark, scratch):
    check(spark, spark.createDataFrame([], PAGES), f"{scratch}/none")
    check(spark, read_table(spark, data_root("sf0.01"), "pages"), f"{scratch}/pages")
