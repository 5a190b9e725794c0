"""Batch jobs and their sinks: feed replacement, empty input, the prediction
count check, dated snapshots, CSV documents and exports."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodlake.functions.csvdoc import parse_csv_records
from moodlake.operators import messages, posts, responses
from moodlake.plans import analytics, exports, feeds, sinks, versions
from moodlake.schemas import POST_SNAPSHOT_COLUMNS
from moodlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, multiset


def test_feed_replace_leaves_the_other_feed(spark, scratch):
    topic = read_table(spark, data_root("sf0.01"), "topic_messages")
    clean, rej = f"{scratch}/clean", f"{scratch}/rejects"
    feeds.news_clean_job(topic, clean, rej)
    feeds.post_clean_job(topic, clean, rej)
    n_posts = spark.read.parquet(versions.current(spark, f"{clean}/feed=posts")).count()
    empty = topic.where(F.lit(False))
    feeds.news_clean_job(empty, clean, rej)
    assert spark.read.parquet(versions.current(spark, f"{clean}/feed=news")).count() == 0
    assert spark.read.parquet(versions.current(spark, f"{clean}/feed=posts")).count() == n_posts
    assert feeds.read_clean(spark, clean).count() == n_posts


def test_combine_skips_the_write_on_empty_input(spark, scratch):
    topic = read_table(spark, data_root("sf0.01"), "topic_messages")
    clean, out = f"{scratch}/clean", f"{scratch}/combined"
    feeds.news_clean_job(topic, clean, f"{scratch}/rejects")
    assert feeds.combine_feeds_job(spark, clean, out)
    before = spark.read.parquet(versions.current(spark, f"{out}/table")).count()
    feeds.news_clean_job(topic.where(F.lit(False)), clean, f"{scratch}/rejects")
    assert not feeds.combine_feeds_job(spark, clean, out)
    assert spark.read.parquet(versions.current(spark, f"{out}/table")).count() == before
    csv = sinks.read_csv(spark, f"{out}/csv", "url STRING, public_post_comments STRING, published_date STRING")
    assert csv.count() == before


def test_combined_csv_round_trips(spark, scratch):
    topic = read_table(spark, data_root("odd"), "topic_messages")
    clean, out = f"{scratch}/clean", f"{scratch}/combined"
    feeds.news_clean_job(topic, clean, f"{scratch}/rejects")
    feeds.post_clean_job(topic, clean, f"{scratch}/rejects")
    feeds.combine_feeds_job(spark, clean, out)
    table = spark.read.parquet(versions.current(spark, f"{out}/table")).select("url", "public_post_comments", "published_date")
    csv = sinks.read_csv(spark, f"{out}/csv", "url STRING, public_post_comments STRING, published_date STRING")
    assert_same_rows(multiset(csv.collect(), table.columns), multiset(table.collect(), table.columns))
    for path in glob.glob(f"{out}/csv/*/*.csv"):
        with open(path, encoding="utf-8") as fh:
            assert fh.readline() == "url,public_post_comments,published_date\n"


def test_missing_text_column_fails_before_any_work(spark):
    df = spark.createDataFrame([("k", "u")], "record_key STRING, url STRING")
    with pytest.raises(ValueError):
        feeds.score_rows(df)


def test_publish_refuses_when_a_prediction_is_missing(spark, scratch):
    combined = spark.createDataFrame(
        [("k1", "u1", "good text", "2024/01/01"), ("k2", "u2", "other text", "2024/01/02")],
        "record_key STRING, url STRING, public_post_comments STRING, published_date STRING")
    table = feeds.publish_scored(spark, combined, f"{scratch}/ok")
    assert table.count() == 2 and table.columns[3] == "Sentiments"
    preds = spark.createDataFrame([("k1", [0.0, 0.0, 5.0, 0.0, 0.0])], "record_key STRING, logits ARRAY<DOUBLE>")
    with pytest.raises(RuntimeError):
        feeds.publish_scored(spark, combined, f"{scratch}/missing", preds)
    assert not os.path.exists(f"{scratch}/missing")
    twice = preds.unionByName(spark.createDataFrame(
        [("k2", [1.0] * 5), ("k2", [2.0] * 5)], "record_key STRING, logits ARRAY<DOUBLE>"))
    with pytest.raises(RuntimeError):
        feeds.publish_scored(spark, combined, f"{scratch}/repeated", twice)
    full = preds.unionByName(spark.createDataFrame([("k2", [9.0, 0.0, 0.0, 0.0, 0.0])],
                                                   "record_key STRING, logits ARRAY<DOUBLE>"))
    got = {r["record_key"]: r["Sentiments"] for r in
           feeds.publish_scored(spark, combined, f"{scratch}/full", full).collect()}
    assert got == {"k1": "Neutral", "k2": "Negative"}


def test_post_snapshot_overwrites_only_the_dates_written(spark, scratch):
    listings = read_table(spark, data_root("sf0.01"), "post_listings")
    snap, rejects = posts.post_listing_snapshot(listings)
    path = f"{scratch}/snapshots"
    sinks.overwrite_partitions(snap, path, "run_date")
    dates = [r[0] for r in snap.select("run_date").distinct().orderBy("run_date").limit(2).collect()]
    one = snap.where(F.col("run_date") == dates[0]).limit(3)
    sinks.overwrite_partitions(one, path, "run_date")
    stored = exports.read_snapshots(spark, path)
    assert stored.where(F.col("run_date") == dates[0]).count() == 3
    assert stored.where(F.col("run_date") == dates[1]).count() == \
        snap.where(F.col("run_date") == dates[1]).count()
    assert snap.count() + rejects.count() == listings.count()


def test_snapshot_author_and_time(spark):
    rows = [(1, None, "20240229", "c", 1, "p1", "t", None, 5, 0.5, 2, 1614834367.9, "/r/c/1", "u", "t5_c")]
    df = spark.createDataFrame(rows, "listing_id BIGINT, fetched_at TIMESTAMP, run_date STRING, "
                               "subreddit STRING, rank INT, id STRING, title STRING, author STRING, "
                               "score BIGINT, upvote_ratio DOUBLE, num_comments BIGINT, created_utc DOUBLE, "
                               "permalink STRING, url STRING, subreddit_id STRING")
    snap, rejects = posts.post_listing_snapshot(df)
    r = snap.first()
    assert r["author"] == "None" and r["time"] == "2021-03-04 05:06:07" and rejects.count() == 0


@pytest.mark.parametrize("max_rows", [300, 7])
def test_post_csv_documents_parse_back_to_the_snapshot(spark, max_rows):
    listings = read_table(spark, data_root("odd"), "post_listings")
    snap, _ = posts.post_listing_snapshot(listings)
    docs = posts.post_csv_documents(snap, max_rows).collect()
    header = ",".join(POST_SNAPSHOT_COLUMNS)
    parsed: Counter = Counter()
    for d in docs:
        assert d["body"].startswith(header + "\n") and d["body"].endswith("\n")
        recs = parse_csv_records(d["body"][len(header) + 1:], len(POST_SNAPSHOT_COLUMNS))
        assert recs is not None and len(recs) == d["n_rows"] <= max_rows
        parsed.update((d["run_date"], *r) for r in recs)
    chunks = Counter(d["run_date"] for d in docs)
    for date, n in chunks.items():
        assert sorted(d["chunk"] for d in docs if d["run_date"] == date) == list(range(1, n + 1))

    def text(v):
        return None if v is None else (repr(v) if isinstance(v, float) else str(v))

    want = Counter((r["run_date"], *[text(r[c]) for c in POST_SNAPSHOT_COLUMNS]) for r in snap.collect())
    assert parsed == want


def test_news_messages_keep_null_fields(spark):
    rows, _ = responses.news_response_ingest(read_table(spark, data_root("odd"), "news_responses"))
    msgs = responses.to_news_messages(rows)
    decoded = messages.decode_news(
        msgs.select("topic", F.lit(0).alias("partition"),
                    F.monotonically_increasing_id().alias("offset"), "value",
                    F.current_timestamp().alias("arrival")))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    got = Counter((r["title"], r["description"], r["url"], r["published_at"]) for r in decoded.collect())
    want = Counter((r["title"], r["description"], r["url"], r["published_at"]) for r in rows.collect())
    assert got == want
    body = msgs.where(F.col("value").isNotNull()).first()["value"].decode()
    assert body.count(":") >= 4 and '"publishedAt"' in body


def test_news_topic_export_round_trips(spark, scratch):
    topic = read_table(spark, data_root("odd"), "topic_messages")
    rows, rejects = exports.news_topic_export(topic)
    sinks.write_csv(rows.select(*exports.EXPORT_COLUMNS), f"{scratch}/csv")
    back = sinks.read_csv(spark, f"{scratch}/csv",
                          "title STRING, description STRING, url STRING, publishedAt STRING")
    cols = list(exports.EXPORT_COLUMNS)
    assert_same_rows(multiset(back.collect(), cols), multiset(rows.collect(), cols))
    assert rejects.count() > 0


def test_scoring_modes_and_input_checks(spark, scratch):
    df = spark.createDataFrame([("k", "u", "some text", "2024/01/01")],
                               "record_key STRING, url STRING, public_post_comments STRING, published_date STRING")
    assert feeds.score_texts(df).columns == ["record_key", "url", "public_post_comments", "Sentiments",
                                             "published_date"]
    probs = feeds.score_texts(df, "probabilities").first()
    assert probs["Negative"] + probs["Neutral"] + probs["Positive"] == pytest.approx(1.0)
    with pytest.raises(ValueError):
        feeds.score_texts(df, "text/csv")
    sinks.write_csv(df.select("url", "public_post_comments"), f"{scratch}/in")
    assert feeds.read_scoring_input(spark, f"{scratch}/in").count() == 1
    with pytest.raises(ValueError):
        feeds.read_scoring_input(spark, f"{scratch}/in", "application/json")
    sinks.write_csv(df.select("url"), f"{scratch}/no_text")
    with pytest.raises(ValueError):
        feeds.read_scoring_input(spark, f"{scratch}/no_text")


def test_dispatch_starts_each_job_once_in_order(spark):
    from moodlake.plans import dispatch
    events = read_table(spark, data_root("sf0.01"), "storage_events")
    calls = []
    fake = {name: (lambda s, r, n=name: calls.append(n)) for name in dispatch.JOB_ORDER}
    ran = dispatch.start_dispatched_jobs(spark, "unused", events, fake)
    assert ran == calls
    assert ran.index("news_clean") < ran.index("combine_feeds_clean") < ran.index("score_and_publish")
    assert len(ran) == len(set(ran))


def test_catalog_tables_read_by_name(spark):
    from moodlake.sources import tables
    tables.register_tables(spark, data_root("sf0.01"), ["communities"])
    assert tables.catalog_table(spark, "communities").count() == \
        read_table(spark, data_root("sf0.01"), "communities").count()


def test_weekly_trend_sums_the_daily_trend(spark):
    from moodlake.operators import reports
    scored = feeds.scored_rows(read_table(spark, data_root("sf0.01"), "topic_messages"))
    weekly = reports.sentiment_weekly_trend(scored)
    daily = reports.sentiment_daily_trend(scored).collect()
    want = Counter()
    import datetime as dt
    for r in daily:
        week = None
        if r["published_date"] is not None:
            d = dt.datetime.strptime(r["published_date"], "%Y/%m/%d").date()
            week = d - dt.timedelta(days=d.weekday())
        want[(week, r["Sentiments"])] += r["rows"]
    got = Counter({(r["week_start"], r["Sentiments"]): r["rows"] for r in weekly.collect()})
    assert got == want


def test_post_csv_documents_number_chunks_across_many_buckets(spark):
    listings = read_table(spark, data_root("odd"), "post_listings")
    snap, _ = posts.post_listing_snapshot(listings)
    docs = posts.post_csv_documents(snap, max_rows=3, bucket_chunks=2).collect()
    per_date: dict = {}
    for d in docs:
        per_date.setdefault(d["run_date"], []).append((d["chunk"], d["n_rows"]))
    want = Counter(r["run_date"] for r in snap.collect())
    for date, chunks in per_date.items():
        assert sorted(c for c, _ in chunks) == list(range(1, len(chunks) + 1))
        assert sum(n for _, n in chunks) == want[date] and all(n <= 3 for _, n in chunks)


def _feed_tables(spark, root, keep):
    """Half of each feed table, so that a later run over the same folder meets other rows."""
    for name, key in (("topic_messages", "offset"), ("post_listings", "listing_id"),
                      ("news_responses", "response_id"), ("storage_events", "event_id")):
        table = read_table(spark, data_root("odd"), name)
        table.where(F.pmod(F.col(key), F.lit(2)) == keep).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")


def test_a_second_run_replaces_or_upserts_the_first(spark, scratch):
    root, out = f"{scratch}/in", f"{scratch}/out"
    _feed_tables(spark, root, 0)
    first = feeds.run_dashboard_refresh(spark, root, out)
    ids = {r[0] for r in first.select("refresh_id").distinct().collect()}
    for run in (analytics.run_post_current_state, analytics.run_article_catalog_upsert):
        run(spark, root, out)
    exports.run_post_listing_snapshot(spark, root, out_dir=out)
    _feed_tables(spark, root, 1)
    topic = read_table(spark, root, "topic_messages")
    second = feeds.run_dashboard_refresh(spark, root, out)
    want = feeds.scored_rows(topic)
    assert_same_rows(multiset(second.collect(), want.columns), multiset(want.collect(), want.columns))
    new_ids = {r[0] for r in second.select("refresh_id").distinct().collect()}
    assert len(ids) == len(new_ids) == 1 and ids != new_ids

    listings = read_table(spark, data_root("odd"), "post_listings")
    want = posts.post_current_state(listings)
    got = analytics.run_post_current_state(spark, root, out)
    assert_same_rows(multiset(got.collect(), want.columns), multiset(want.collect(), want.columns))
    found = read_table(spark, data_root("odd"), "news_responses")
    want = responses.article_catalog_view(responses.merge_article_catalog(None, found))
    got = analytics.run_article_catalog_upsert(spark, root, out)
    assert_same_rows(multiset(got.collect(), want.columns), multiset(want.collect(), want.columns))

    old, new = (posts.post_listing_snapshot(listings.where(F.pmod("listing_id", F.lit(2)) == i))[0]
                for i in (0, 1))
    want = new.unionByName(old.join(new.select("run_date").distinct(), "run_date", "left_anti"))
    got = exports.run_post_listing_snapshot(spark, root, out_dir=out)
    assert_same_rows(multiset(got.collect(), want.columns), multiset(want.collect(), want.columns))


def test_dispatch_runs_the_jobs_on_each_others_outputs(spark, scratch):
    root = data_root("sf0.01")
    routed = analytics.run_storage_event_dispatch(spark, root, scratch)
    assert routed.where("status = 'rejected'").count() > 0
    got = spark.read.parquet(versions.current(spark, f"{scratch}/scored/table"))
    want = feeds.scored_rows(read_table(spark, root, "topic_messages"))
    assert_same_rows(multiset(got.collect(), want.columns), multiset(want.collect(), want.columns))
