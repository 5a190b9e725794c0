"""Jobs that keep the feed in order: requests, compaction, missing scores, reconciling,
new phrases and alerts, against plain Python over odd and given tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodlake.functions import scoring
from moodlake.operators import messages, news, reports, storage
from moodlake.operators.predictions import labels_of_version
from moodlake.plans import analytics, compaction, endpoint, rescoring
from moodlake.sources.tables import read_table
from moodlake.streaming.landing import LANDED
from tests.conftest import data_root

REQUEST = "request_key string, content_type string, body binary"


def labels_of(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    return {r.t: r.s for r in rows.select("t", scoring.sentiment(scoring.standin_logits("t")).alias("s")).collect()}


def test_requests_are_answered_in_order_and_apart(spark):
    """Made-up request bodies, some of them broken."""
    long = "very long " * 20_000
    bodies = {
        "ok": 'id,public_post_comments\n1,"a, ""b""\nc"\n2,\n3,plain\n4," outer "\n',
        "long": f"public_post_comments\r\n{long}\r\nplain\r\n", "header": "id,public_post_comments",
        "no column": "id,title\n1,plain\n", "ragged": "id,public_post_comments\n1\n", "empty": "",
        "quote": 'public_post_comments\n"open\n', "divided header": "id\rpublic_post_comments\n1\n"}
    rows = [(k, "text/csv", bytearray(v.encode())) for k, v in bodies.items()]
    rows += [("null", "text/csv", None), ("bytes", "text/csv", bytearray(b"public_post_comments\n\xff\n")),
             ("type", "text/html", rows[0][2]), ("no type", None, rows[0][2])]
    frame = spark.createDataFrame(rows, REQUEST)
    plan = endpoint.answer_requests(frame)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan  # whole documents would go to Python workers in large batches
    got = {r.request_key: (r.status, r.n_rows, r.labels) for r in endpoint.answer_requests(frame).collect()}
    label = labels_of(spark, ['a, "b"\nc', "plain", " outer ", long])
    assert got.pop("ok") == ("ok", 4, [label['a, "b"\nc'], None, label["plain"], label[" outer "]])
    assert got.pop("long") == ("ok", 2, [label[long], label["plain"]])
    assert got.pop("header") == ("ok", 0, [])
    assert len(got) == len(rows) - 3 and set(got.values()) == {("error", None, None)}
    shares = endpoint.answer_requests(frame, "text/csv").where("request_key = 'ok'").first().probabilities
    assert shares[1]["Negative"] is None and math.isclose(sum(shares[2]), 1)
    with pytest.raises(ValueError):
        endpoint.answer_requests(frame, "text/html")


def test_compaction_keeps_every_message_and_rewrites_only_new_days(spark, scratch, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 300)
    def landed(days, topic="news_topic"):
        return [(f"{topic}-0-{d * 100 + i}.csv", topic, 0, d * 100 + i, f"body {i} é" * 3,
                 dt.datetime(2026, 3, d, 23, 59)) for d in days for i in range(20)]
    first = landed([1, 2]) + landed([2], "reddit_topic")
    frame = spark.createDataFrame(first, LANDED)
    held = {(r.topic, r.day.day): r for r in compaction.compact(frame, scratch).collect()}
    assert set(held) == {("news_topic", 1), ("news_topic", 2), ("reddit_topic", 2)}
    size = sum(len(r[4].encode()) for r in landed([1]))
    assert all(r.messages == 20 and r.body_bytes == size and 1 <= r.files <= 1 + size // 300 for r in held.values())
    late = [("news_topic-1-7.csv", "news_topic", 1, 7, "", dt.datetime(2026, 3, 2))]
    frame = frame.unionByName(spark.createDataFrame(late, LANDED))
    for _ in range(2):
        compaction.compact(frame, scratch)
        index = {(r.topic, r.day.day): r.version for r in compaction.sinks.partition_index(spark, scratch).collect()}
        assert index == {("news_topic", 1): 1, ("news_topic", 2): 2, ("reddit_topic", 2): 1}
    assert sorted(map(tuple, compaction.read_compacted(spark, scratch).collect())) == sorted(first + late)
    assert compaction.compact(frame.limit(0), f"{scratch}/none").count() == 0


def test_only_missing_predictions_are_made(spark, scratch):
    root = data_root("odd")
    articles = {r.record_key: r.description for r in
                messages.news_articles(read_table(spark, root, "topic_messages")).collect()}
    outputs = read_table(spark, root, "model_outputs")
    stored = {r.record_key: r.Sentiments for r in labels_of_version(outputs).collect() if r.Sentiments}
    fresh = labels_of(spark, {t for t in articles.values() if t})
    expected = {k: (stored[k], "stored") if k in stored else (fresh[t], "new") if t else (None, "none")
                for k, t in articles.items()}
    got = rescoring.run_score_missing_records(spark, root, scratch).collect()
    assert len(got) == len(expected) and {r.record_key: (r.Sentiments, r.source) for r in got} == expected
    again = rescoring.run_score_missing_records(spark, root, scratch).collect()
    assert {r.record_key: r.Sentiments for r in again} == {k: s for k, (s, _) in expected.items()}
    assert not any(r.source == "new" for r in again)
    def others(table):
        return Counter((r.record_key, r.model_version, str(r.logits)) for r in table.collect()
                       if r.model_version != "bert5-v1" or r.record_key not in expected)
    assert others(rescoring.read_predictions(spark, f"{scratch}/predictions")) == others(outputs)


def test_reconcile_uses_the_last_event(spark):
    keys = [(f"news_topic-0-{i}.csv",) for i in range(4)] + [("reddit_topic-0-1.csv",)]
    events = [(i, name, bucket, key, seq) for i, (name, bucket, key, seq) in enumerate([
        ("ObjectCreated:Put", "raw-news-zone", "news_topic-0-0.csv", "02"),
        ("ObjectRemoved:Delete", "raw-news-zone", "news_topic-0-0.csv", "01"),
        ("ObjectCreated:Put", "raw-news-zone", "news_topic-0-1.csv", "01"),
        ("ObjectRemoved:Delete", "raw-news-zone", "news_topic-0-1.csv", "0A"),
        ("ObjectRemoved:Delete", "raw-news-zone", "news_topic-0-1.csv", "0A"),
        ("ObjectCreated:Put", "raw-reddit-zone", "news_topic-0-2.csv", "01"),
        ("ObjectCreated:Copy", "raw-news-zone", "news_topic-0-3.csv", "01"),
        ("ObjectCreated:Put", "raw-news-zone", "news_topic-9-9.csv", "01"),
        ("ObjectCreated:Put", "raw-news-zone", "news_topic-9-09.csv", "01"),
        ("ObjectCreated:Put", "raw-news-zone", "news_topic-9-9.csv\n", "01"),
        ("ObjectRemoved:Delete", "raw-reddit-zone", "reddit_topic-5-5.csv", "01")])]
    got = storage.landing_reconcile(
        spark.createDataFrame(keys * 2, "landing_key string"),
        spark.createDataFrame(events, "event_id long, event_name string, bucket string, object_key string, "
                                      "sequencer string"))
    assert sorted(map(tuple, got.collect())) == [
        ("news_topic-0-1.csv", "missing"), ("news_topic-0-2.csv", "missing"), ("news_topic-9-9.csv", "orphan"),
        ("reddit_topic-0-1.csv", "missing")]


def test_emerging_phrases_equal_a_plain_count(spark):
    root = data_root("odd")
    word = re.compile(r"[^\W_]+")  # the texts chosen below hold no marks, so \w will do
    articles = messages.news_articles(read_table(spark, root, "topic_messages")).where(
        r"NOT coalesce(title || description, title, description, '') RLIKE '[\\p{M}\\p{Nl}\\p{No}]'").checkpoint()
    phrases = read_table(spark, root, "watch_phrases")
    watched = {" ".join(word.findall(r.phrase.lower())) for r in phrases.collect() if r.active}
    counts = defaultdict(Counter)
    for r in articles.where("published_ts IS NOT NULL").collect():
        found = set()
        for text in filter(None, (r.title, r.description)):
            words = word.findall(text.lower())
            found.update(map(" ".join, zip(words, words[1:])))
        day = r.published_ts.date()
        counts[day - dt.timedelta(day.weekday())].update(found)
    expected = set()
    for week, now in counts.items():
        before = counts.get(week - dt.timedelta(7), Counter())
        ranked = sorted((-(n + 1) / (before[p] + 1), -n, p.encode(), before[p]) for p, n in now.items()
                        if p not in watched)
        expected |= {(week, i + 1, p.decode(), -n, b, -g) for i, (g, n, p, b) in enumerate(ranked[:5])}
    assert set(map(tuple, news.emerging_phrases(articles, phrases, 5).collect())) == expected


def test_alerts_use_calendar_days(spark):
    share = {"2026/03/01": (50, 100), "2026/03/02": (0, 0), "2026/03/03": (80, 100), "2026/03/31": (10, 10),
             "2026/05/20": (3, 4), "2026/05/21": (1, 1)}
    rows = [(day, "Negative" if i < bad else "Neutral") for day, (bad, n) in share.items() for i in range(n)]
    rows += [(None, "Negative"), ("2026/03/01", None)]
    got = {r.published_date: r for r in reports.sentiment_shift_alerts(
        spark.createDataFrame(rows, "published_date string, Sentiments string")).collect()}
    assert set(got) == {d for d, (_, n) in share.items() if n}
    assert (got["2026/03/01"].baseline_rows, got["2026/03/01"].baseline_share, got["2026/03/01"].z) == (0, None, None)
    assert math.isclose(got["2026/03/03"].z, .3 / math.sqrt(.25 / 100)) and got["2026/03/03"].alert
    assert got["2026/03/31"].baseline_rows == 100 and got["2026/03/31"].baseline_share == .8
    assert got["2026/05/20"].z is None and not got["2026/05/21"].alert


@pytest.mark.parametrize("query", [analytics.run_landing_reconcile, analytics.run_emerging_phrases])
def test_given_tables(spark, query):
    assert query(spark, data_root("sf0.01")).where(F.lit(True)).count() > 0
