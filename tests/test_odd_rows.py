"""Operators on small hand-made rows with nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt


from moodlake.operators import messages, news, posts, responses, storage
from moodlake.sources.tables import read_table
from tests.conftest import data_root

RESPONSES = ("response_id BIGINT, requested_at TIMESTAMP, query STRING, window_from STRING, "
             "window_to STRING, status_code INT, status STRING, message STRING, total_results BIGINT, "
             "articles ARRAY<STRUCT<source: STRUCT<id: STRING, name: STRING>, author: STRING, "
             "title: STRING, description: STRING, url: STRING, publishedAt: STRING, content: STRING>>")


def _article(title, url, published=None, description=None):
    return ((None, "outlet"), None, title, description, url, published, None)


def test_responses_rejects_and_positions(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, t, "q", "2026-03-01T00:00:00", "2026-03-01T01:00:00", 200, "ok", None, 2,
             [_article("a", "u1"), _article("b", None)]),
            (2, t, "q", "2026-03-01T01:00:00", "2026-03-01T02:00:00", 200, "ok", None, 0, []),
            (3, t, "q", "2026-03-01T02:00:00", "2026-03-01T03:00:00", 429, "error", "Too many", None, None),
            (4, t, "q", "2026-03-01T03:00:00", "2026-03-01T04:00:00", 500, "error", None, None, None),
            (5, t, "q", "2026-03-01T04:00:00", "2026-03-01T05:00:00", 200, None, None, None, None)]
    df = spark.createDataFrame(rows, RESPONSES)
    arts, rejects = responses.news_response_ingest(df)
    assert sorted((r["response_id"], r["position"], r["title"]) for r in arts.collect()) == [
        (1, 1, "a"), (1, 2, "b")]
    assert {r["response_id"]: r["reason"] for r in rejects.collect()} == {
        3: "Too many", 4: "Unknown error", 5: "Unknown error"}
    summary = {(r["status_code"], r["reason"]): (r["responses"], r["articles"], r["empty"])
               for r in responses.response_failure_summary(df).collect()}
    assert summary[(200, None)] == (2, 2, 1)
    gaps = responses.poll_coverage_gaps(df).collect()
    assert [(g["gap_start"], g["gap_end"]) for g in gaps] == []


def test_poll_gaps_merge_touching_and_overlapping_windows(spark):
    t = dt.datetime(2026, 3, 1)
    wins = [("2026-03-01T00:00:00", "2026-03-01T01:00:00"), ("2026-03-01T01:00:00", "2026-03-01T02:00:00"),
            ("2026-03-01T01:30:00.5", "2026-03-01T03:00:00"), ("2026-03-01T05:00:00", "2026-03-01T06:00:00"),
            ("2026-03-01T07:00:00", "2026-03-01T06:30:00"), ("bad", "2026-03-01T08:00:00")]
    rows = [(i, t, "q", a, b, 200, "ok", None, 1, [_article("x", "u")]) for i, (a, b) in enumerate(wins)]
    gaps = responses.poll_coverage_gaps(spark.createDataFrame(rows, RESPONSES)).collect()
    assert [(g["gap_start"], g["gap_end"], g["gap_hours"]) for g in gaps] == [
        (dt.datetime(2026, 3, 1, 3), dt.datetime(2026, 3, 1, 5), 2.0)]


def test_dispatch_is_case_sensitive_and_keeps_repeats(spark):
    rows = [(1, "raw-news-zone", "news_topic-0-1.csv", "s1"), (2, "Raw-News-Zone", "x.csv", "s2"),
            (3, "combined-clean", "clean_output_file.csv", "s3"), (4, "combined-clean", "other.csv", "s4"),
            (5, "raw-news-zone", "news_topic-0-1.csv", "s1")]
    df = spark.createDataFrame(rows, "event_id BIGINT, bucket STRING, object_key STRING, sequencer STRING")
    got = {r["event_id"]: (r["jobs"], r["status"]) for r in storage.storage_event_dispatch(df).collect()}
    assert got[1] == (["news_clean", "combine_feeds_clean"], "started") == got[5]
    assert got[2] == ([], "rejected") and got[4] == ([], "rejected")
    assert got[3] == (["score_and_publish"], "started")


def test_top_posts_break_ties_by_id_and_never_share_a_rank(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, t, "20260301", "c", r, pid, "t", "a", score, 0.5, 1, 1.0, "/p", "u", "t5_c")
            for r, (pid, score) in enumerate([("b", 5), ("a", 5), ("c", 7), ("d", -1)], 1)]
    rows.append((2, t + dt.timedelta(hours=1), "20260301", "c", 1, "d", "t", "a", 9, 0.5, 1, 1.0, "/p", "u", "t5_c"))
    df = spark.createDataFrame(rows, read_table(spark, data_root("sf0.01"), "post_listings").schema)
    got = [(r["rank"], r["id"], r["score"]) for r in posts.top_posts(df, 3).orderBy("rank").collect()]
    assert got == [(1, "d", 9), (2, "c", 7), (3, "a", 5)]
    assert posts.community_filter(df, "C").count() == 5


def test_time_ranges_split_without_overlap(spark):
    arts = messages.news_articles(read_table(spark, data_root("odd"), "topic_messages"))
    a, b, c = "2026-03-01T00:00:00Z", "2026-04-15T12:00:00Z", "2026-07-01T00:00:00Z"
    left = {r[0] for r in news.time_range_filter(arts, a, b).collect()}
    right = {r[0] for r in news.time_range_filter(arts, b, c).collect()}
    whole = {r[0] for r in news.time_range_filter(arts, a, c).collect()}
    assert not left & right and left | right == whole


def test_latest_articles_order_nulls_last(spark):
    ts = dt.datetime(2026, 3, 1)
    rows = [("k1", None, "t", ts), ("k2", "b", "t", ts), ("k3", "a", "t", ts), ("k0", None, "t", ts),
            ("k4", "z", "t", ts - dt.timedelta(seconds=1)), ("k5", "y", "t", None)]
    df = spark.createDataFrame(rows, "record_key STRING, url STRING, title STRING, published_ts TIMESTAMP")
    got = [r["record_key"] for r in news.latest_articles(df, 5).orderBy("rank").collect()]
    assert got == ["k3", "k2", "k0", "k1", "k4"]
