"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from moodlake.functions import codec, csvdoc, dates, scoring, text


def _probs_from(p):
    return [math.log(x) for x in p]


LABEL_CASES = [
    (_probs_from([.05, .05, .1, .3, .5]), (.1, .1, .8), "Positive"),
    (_probs_from([.1, .1, .5, .2, .1]), (.2, .5, .3), "Neutral"),
    (_probs_from([.2, .2, .3, .15, .15]), (.4, .3, .3), "Negative"),
    (_probs_from([.25, .125, .375, .125, .125]), (.375, .375, .25), "Negative"),
    (_probs_from([.125, .125, .375, .25, .125]), (.25, .375, .375), "Neutral"),
    ([0.0, 0.0, 0.0, 0.0, 0.0], (.4, .2, .4), "Negative"),
    ([1.0, 2.0, 3.0, 4.0, 5.0], (.043341, .086129, .870530), "Positive"),
    ([1000.0, 1000.0, 0.0, 0.0, 0.0], (1.0, 0.0, 0.0), "Negative"),
]
INVALID = [None, [1.0, 2.0, 3.0, 4.0], [1.0, None, 3.0, 4.0, 5.0], [float("nan")] * 5,
           [1.0, 2.0, float("inf"), 4.0, 5.0], [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]]


def test_label_ties_on_exact_probabilities(spark):
    cases = [([.2, .2, .3, .15, .15], "Negative"), ([.25, .125, .375, .125, .125], "Negative"),
             ([.125, .125, .375, .25, .125], "Neutral"), ([.2] * 5, "Negative")]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p ARRAY<DOUBLE>")
    p = [F.get("p", i) for i in range(5)]
    got = df.select(scoring.label(p[0] + p[1], p[2], p[3] + p[4])).collect()
    assert [r[0] for r in got] == [w for _, w in cases]


def test_labels_collapse_before_choosing(spark):
    rows = [(i, l) for i, (l, _, _) in enumerate(LABEL_CASES) if i not in (3, 4)]
    df = spark.createDataFrame(rows, "i INT, logits ARRAY<DOUBLE>")
    out = scoring.with_label(scoring.with_probabilities(df, "logits"), "logits", "label", "stars")
    got = {r["i"]: r for r in out.collect()}
    for i, (_, probs, label) in enumerate(LABEL_CASES):
        if i not in got:
            continue
        r = got[i]
        assert r["label"] == label, (i, r)
        assert (round(r["Negative"], 6), round(r["Neutral"], 6), round(r["Positive"], 6)) == \
            pytest.approx(probs, abs=2e-6)
        assert r["Negative"] + r["Neutral"] + r["Positive"] == pytest.approx(1.0)


def test_invalid_logits_give_null_and_keep_the_row(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(INVALID)], "i INT, logits ARRAY<DOUBLE>")
    out = scoring.with_label(scoring.with_probabilities(df, "logits"), "logits", "label", "stars")
    rows = out.collect()
    assert len(rows) == len(INVALID)
    for r in rows:
        assert r["label"] is None and r["stars"] is None and r["Negative"] is None


def test_stars_lowest_index_wins_ties(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0, 0.0, 2.0],), ([0.0] * 5,), ([0.0, 0.0, 0.0, 0.0, 1.0],)],
                               "logits ARRAY<DOUBLE>")
    got = [r["stars"] for r in scoring.with_label(df, "logits", "l", "stars").collect()]
    assert got == [2, 1, 5]


def test_standin_logits_match_python_md5(spark):
    import hashlib
    texts = ["hello", "café ☕", " NA ", "x" * 20000]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",)], "t STRING")
    got = df.select("t", scoring.standin_logits("t").alias("l")).collect()
    for r in got:
        if not r["t"]:
            assert r["l"] is None
        else:
            want = [b / 64 for b in hashlib.md5(r["t"].encode()).digest()[:5]]
            assert r["l"] == want


DATE_CASES = [
    ("2024-05-08T12:34:56Z", "2024/05/08"),
    ("2021-03-04 05:06:07", "2021/03/04"),
    ("2024-05-08T23:30:00-05:00", "2024/05/09"),
    ("2026-02-26T08:47:29.007Z", "2026/02/26"),
    ("2024/05/08", None), ("garbage", None), ("", None), (None, None),
    ("2024-05-08T12:34:56", None),
]


def test_format_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "published_date STRING")
    got = [r[0] for r in dates.format_dates(df).collect()]
    assert got == [want for _, want in DATE_CASES]


def test_format_dates_passes_a_table_without_the_column(spark):
    df = spark.createDataFrame([("a",)], "url STRING")
    assert dates.format_dates(df).collect() == df.collect()


def test_epoch_text_and_run_dates(spark):
    df = spark.createDataFrame([(1614834367.0,), (1614834367.9,)], "e DOUBLE")
    assert [r[0] for r in df.select(dates.epoch_to_text("e")).collect()] == [
        "2021-03-04 05:06:07", "2021-03-04 05:06:07"]
    cases = [("20240229", True), ("20230229", False), ("2024-01-01", False), ("202411", False),
             ("20260231", False), (None, False), ("２０２４０２２９", False), ("20240229 ", False)]
    rd = spark.createDataFrame([(c,) for c, _ in cases], "r STRING")
    assert [r[0] for r in rd.select(dates.valid_run_date("r")).collect()] == [v for _, v in cases]


def test_parse_instant(spark):
    cases = [("2024-05-08T12:34:56Z", dt.datetime(2024, 5, 8, 12, 34, 56)),
             ("2024-05-08T12:34:56.5+01:00", dt.datetime(2024, 5, 8, 11, 34, 56, 500000)),
             ("2024-05-08T12:34:56", None), ("2024-05-08 12:34:56Z", None),
             ("2024-05-08T12:34:56Zjunk", None), ("not a date", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s STRING")
    assert [r[0] for r in df.select(dates.parse_instant("s")).collect()] == [w for _, w in cases]


def test_url_host(spark):
    cases = [("https://Daily.Example/a/b", "daily.example"), ("http://x.example:8080/p", "x.example"),
             ("https://x.example?q=1", "x.example"), ("https://x.example#f", "x.example"),
             ("ftp://a.b", "a.b"), ("no-scheme.example/x", None), (None, None),
             ("https://", ""), ("a://b://c/d", "b")]
    df = spark.createDataFrame([(u,) for u, _ in cases], "u STRING")
    assert [r[0] for r in df.select(text.url_host("u")).collect()] == [w for _, w in cases]


def test_json_object_reasons(spark):
    # Made-up message bodies for the test, corrupted on purpose.
    cases = [(b'{"title": "a"}', None), (b'  {"a": 1}\n', None), (b'\xef\xbb\xbf{"title": "bom"}', "not_json"),
             (b'{bad', "not_json"), (b'{"title": "half', "not_json"), (b'{"a":1} x', "not_json"),
             (b'[]', "not_object"), (b'null', "not_object"), (b'"s"', "not_object"),
             (b'\xffA', "invalid_utf8"), (b'', "no_body"), (None, "no_body"),
             (b'{"a":1,"a":2}', None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value BINARY")
    got = [r[0] for r in df.select(codec.json_object_reason("value")).collect()]
    assert got == [w for _, w in cases]


def test_json_fields_are_case_sensitive_and_keep_text(spark):
    # Made-up message bodies for the test.
    body = '{"Title": "upper", "title": "  x\\ny ", "url": null, "publishedAt": "2024-01-01T00:00:00Z"}'
    df = spark.createDataFrame([(bytearray(body.encode()),)], "value BINARY")
    r = df.select(*[codec.json_field("value", f).alias(f) for f in
                    ("title", "description", "url", "publishedAt")]).first()
    assert r["title"] == "  x\ny " and r["description"] is None and r["url"] is None
    assert r["publishedAt"] == "2024-01-01T00:00:00Z"


def test_csv_records_parse():
    ok = 'a,,"",b\r\n"x\r\ny",2,,\n'
    assert csvdoc.parse_csv_records(ok, 4) == [["a", None, "", "b"], ["x\r\ny", "2", None, None]]
    assert csvdoc.parse_csv_records('a,"unterminated\n', 2) is None
    assert csvdoc.parse_csv_records('a,b\nc\n', 2) is None
    assert csvdoc.parse_csv_records("", 2) == []
    assert csvdoc.parse_csv_records(None, 2) is None


def test_csv_records_in_a_column_are_those_of_the_parser(spark):
    # Made-up documents: every text of up to six pieces, most of them broken CSV.
    pieces = ["a", '"', ",", "\n", "\r"]
    texts = ["".join(p) for n in range(7) for p in itertools.product(pieces, repeat=n)]
    texts += [None, '"x ""y""\r\n, 😀",\x00\n,""\r\n', '"' + '""' * 50_000 + '",b', "x," + "y" * 200_000, 'a,b\n' * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").repartition(4)
    for n in (1, 2, 3):
        got = {r.i: r.r for r in df.select("i", csvdoc.csv_records(F.col("t"), n).alias("r")).collect()}
        wrong = [t for i, t in enumerate(texts) if got[i] != csvdoc.parse_csv_records(t, n)]
        assert not wrong, (n, len(wrong), [str(t)[:20] for t in wrong[:20]])


def test_csv_names_are_those_of_the_parser(spark):
    # Made-up headers, most of them oddly quoted.
    headers = ["".join(p) for n in range(7) for p in itertools.product(["a", '"', ",", "\r"], repeat=n)]

    def parsed(header):
        try:
            return next(csv.reader([header.removesuffix("\r")]), []) or [""]
        except csv.Error:
            return None

    df = spark.createDataFrame(list(enumerate(headers)), "i int, t string").repartition(4)
    got = {r.i: r.r for r in df.select("i", csvdoc.csv_names(F.col("t")).alias("r")).collect()}
    wrong = [(t, got[i], parsed(t)) for i, t in enumerate(headers) if got[i] != parsed(t)]
    assert not wrong, (len(wrong), wrong[:20])


def test_csv_line_round_trips_awkward_text(spark):
    values = ['plain', 'a,b', 'say "hi"', 'line\nbreak', 'crlf\r\nx', ' outer ', 'trail\\', '😀', 'NA', '', None]
    df = spark.createDataFrame([(v, "k") for v in values], "v STRING, k STRING")
    lines = [r[0] for r in df.select(csvdoc.csv_line(F.col("v"), F.col("k"))).collect()]
    parsed = [csvdoc.parse_csv_records(line + "\n", 2)[0] for line in lines]
    assert [p[0] for p in parsed] == values
