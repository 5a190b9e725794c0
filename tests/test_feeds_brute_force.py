"""The flagship path (decode, clean, combine, score, roll up) against a
brute-force computation in plain Python over the same messages."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import json
import math
import re
from collections import Counter

import pytest

from moodlake.operators import messages, reports
from moodlake.plans import feeds
from moodlake.sources.tables import read_table
from tests.conftest import data_root

HEADER = "id,title,author,score,upvote_ratio,number_of_comments,time,permalink,url,subreddit_id"
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def day_of(text):
    if text is None:
        return None
    if ISO.match(text):
        frac = re.search(r"\.(\d+)", text)
        base = re.sub(r"\.\d+", "", text).replace("Z", "+00:00")
        stamp = dt.datetime.fromisoformat(base)
        if frac:
            stamp += dt.timedelta(microseconds=int(frac.group(1)[:6].ljust(6, "0")))
        return stamp.astimezone(dt.timezone.utc).strftime("%Y/%m/%d")
    if PLAIN.match(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").strftime("%Y/%m/%d")
        except ValueError:
            return None
    return None


def label_of(text):
    if not text:
        return None
    logits = [b / 64 for b in hashlib.md5(text.encode("utf-8")).digest()[:5]]
    top = max(logits)
    es = [math.exp(x - top) for x in logits]
    total = es[0] + es[1] + es[2] + es[3] + es[4]
    ps = [e / total for e in es]
    neg, neu, pos = ps[0] + ps[1], ps[2], ps[3] + ps[4]
    if neg >= neu and neg >= pos:
        return "Negative"
    return "Neutral" if neu >= pos else "Positive"


def expected_scored(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r["value"])
    out = []
    for (topic, part, off), value in seen.items():
        if not value:
            continue
        try:
            body = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if topic == "news_topic":
            if body.startswith("\ufeff"):
                continue
            try:
                obj = json.loads(body)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            text = obj.get("description")
            out.append((f"news_topic-{part}-{off}", obj.get("url"), text, label_of(text),
                        day_of(obj.get("publishedAt"))))
        elif topic == "reddit_topic":
            first, _, rest = body.partition("\n")
            if first != HEADER:
                continue
            try:
                recs = list(csv.reader(io.StringIO(rest, newline=""), strict=True,
                                       quoting=csv.QUOTE_NOTNULL))
            except csv.Error:
                continue
            if any(len(rec) != 10 for rec in recs):
                continue
            for n, rec in enumerate(recs, 1):
                out.append((f"reddit_topic-{part}-{off}#{n}", rec[8], rec[1], label_of(rec[1]),
                            day_of(rec[6])))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scored_rows_and_daily_trend_match_brute_force(spark, scale):
    topic = read_table(spark, data_root(scale), "topic_messages")
    want = expected_scored(topic.collect())
    scored = feeds.scored_rows(topic)
    got = [tuple(r) for r in scored.select("record_key", "url", "public_post_comments",
                                           "Sentiments", "published_date").collect()]
    assert Counter(got) == Counter(want)
    trend = {(r["published_date"], r["Sentiments"]): r["rows"]
             for r in reports.sentiment_daily_trend(scored).collect()}
    assert trend == dict(Counter((w[4], w[3]) for w in want))
    assert sum(trend.values()) == len(want)


def test_reject_summary_matches_brute_force(spark):
    topic = read_table(spark, data_root("sf0.1"), "topic_messages")
    seen = {}
    for r in topic.collect():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r["value"])
    want = Counter()
    for (t, _, _), value in seen.items():
        if t not in ("news_topic", "reddit_topic"):
            want[(t, "unknown_topic")] += 1
            continue
        if not value:
            want[(t, "no_body")] += 1
            continue
        try:
            body = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            want[(t, "invalid_utf8")] += 1
            continue
        if t == "news_topic":
            try:
                obj = None if body.startswith("\ufeff") else json.loads(body)
            except ValueError:
                obj = None
                want[(t, "not_json")] += 1
                continue
            if body.startswith("\ufeff"):
                want[(t, "not_json")] += 1
            elif not isinstance(obj, dict):
                want[(t, "not_object")] += 1
        else:
            first, _, rest = body.partition("\n")
            if first != HEADER:
                want[(t, "bad_header")] += 1
                continue
            try:
                recs = list(csv.reader(io.StringIO(rest, newline=""), strict=True))
                if any(len(rec) != 10 for rec in recs):
                    want[(t, "bad_csv")] += 1
            except csv.Error:
                want[(t, "bad_csv")] += 1
    got = {(r["topic"], r["reason"]): r["messages"]
           for r in messages.reject_summary(topic).collect()}
    assert got == dict(want)


def test_feed_roll_ups_match_brute_force(spark):
    topic = read_table(spark, data_root("odd"), "topic_messages")
    want = expected_scored(topic.collect())
    scored = feeds.scored_rows(topic)
    feed = lambda key: "news" if key.startswith("news_topic-") else "posts"
    by_feed = {(r["feed"], r["published_date"], r["Sentiments"]): r["rows"]
               for r in reports.sentiment_daily_by_feed(scored).collect()}
    assert by_feed == dict(Counter((feed(w[0]), w[4], w[3]) for w in want))
    volume = {(r["feed"], r["published_date"]): (r["rows"], r["distinct_urls"])
              for r in reports.feed_volume_daily(feeds.combined_rows(topic)).collect()}
    groups: dict = {}
    for w in want:
        rows, urls = groups.setdefault((feed(w[0]), w[4]), [0, set()])
        groups[(feed(w[0]), w[4])][0] = rows + 1
        if w[1] is not None:
            urls.add(w[1])
    assert volume == {k: (v[0], len(v[1])) for k, v in groups.items()}
    shares = {r["Sentiments"]: (r["rows"], r["share"])
              for r in reports.sentiment_distribution(scored).collect()}
    counts = Counter(w[3] for w in want)
    assert {k: v[0] for k, v in shares.items()} == dict(counts)
    assert sum(v[1] for v in shares.values()) == pytest.approx(1.0)
