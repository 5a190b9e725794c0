"""Streaming jobs across a restart: nothing lands twice, nothing is lost, and
the final result equals the batch computation over the same rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodlake.functions import codec
from moodlake.operators import messages, posts, reports
from moodlake.plans import feeds, versions
from pyspark.sql import functions as F

from moodlake.sources.tables import read_table, stream_table
from moodlake.streaming import enrich, landing, polls
from moodlake.streaming import posts as post_stream
from tests.conftest import assert_same_rows, data_root, multiset


def _split(src: str, name: str, dest: str, parts: int, replay_first: bool = False) -> list[pa.Table]:
    """Cut a table into ``parts`` slices; the last slice also repeats a few rows
    of the first (redelivered copies arriving later)."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    slices = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    slices[-1] = pa.concat_tables([slices[-1], slices[0].slice(0, 5)])
    if replay_first:
        slices.append(slices[0])
    os.makedirs(os.path.join(dest, f"{name}.parquet"), exist_ok=True)
    return slices


def _add(dest: str, name: str, part: pa.Table, i: int) -> None:
    pq.write_table(part, os.path.join(dest, f"{name}.parquet", f"part-{i:03d}.parquet"))


def test_news_landing_restart_lands_each_message_once(spark, scratch):
    src, root, out = data_root("sf0.01"), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    first, second = _split(src, "topic_messages", root, 2)
    _add(root, "topic_messages", first, 0)
    landing.run_topic_landing(spark, root, "news_topic", out)
    _add(root, "topic_messages", second, 1)
    landed = landing.run_topic_landing(spark, root, "news_topic", out).collect()
    keys = [r["landing_key"] for r in landed]
    assert len(keys) == len(set(keys))
    topic = read_table(spark, src, "topic_messages").where("topic = 'news_topic'")
    expected = (topic.where(F.col("value").isNotNull() & codec.utf8_valid("value"))
                .select("partition", "offset").distinct().count())
    assert len(keys) == expected
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/rejects")
    assert {r["reason"] for r in rejects.collect()} <= {"no_body", "invalid_utf8"}


def test_enrich_and_daily_trend_restart_equal_batch(spark, scratch):
    src, root = data_root("sf0.01"), os.path.join(scratch, "in")
    out_e, out_t = os.path.join(scratch, "enrich"), os.path.join(scratch, "trend")
    first, second = _split(src, "topic_messages", root, 2)
    _add(root, "topic_messages", first, 0)
    enrich.run_sentiment_stream_enrich(spark, root, out_e)
    enrich.run_stream_daily_trend(spark, root, out_t)
    _add(root, "topic_messages", second, 1)
    scored = enrich.run_sentiment_stream_enrich(spark, root, out_e)
    trend = enrich.run_stream_daily_trend(spark, root, out_t)
    batch = feeds.scored_rows(read_table(spark, src, "topic_messages"))
    assert_same_rows(multiset(scored.collect(), scored.columns), multiset(batch.collect(), scored.columns))
    batch_trend = reports.sentiment_daily_trend(batch)
    assert_same_rows(multiset(trend.collect(), trend.columns),
                     multiset(batch_trend.collect(), trend.columns))
    stream_rejects = (spark.read.option("recursiveFileLookup", "true").parquet(f"{out_e}/rejects")
                      .groupBy("topic", "reason").count().collect())
    batch_rejects = messages.reject_summary(read_table(spark, src, "topic_messages")).collect()
    assert {(r[0], r[1]): r[2] for r in stream_rejects} == \
        {(r["topic"], r["reason"]): r["messages"] for r in batch_rejects}
    dashboard = spark.read.parquet(versions.current(spark, f"{out_e}/dashboard/daily_trend"))
    assert_same_rows(multiset(dashboard.collect(), trend.columns),
                     multiset(batch_trend.collect(), trend.columns))


def test_hourly_volume_counts_each_message_once(spark, scratch):
    src, root, out = data_root("sf0.01"), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    first, second = _split(src, "topic_messages", root, 2)
    _add(root, "topic_messages", first, 0)
    enrich.run_stream_hourly_volume(spark, root, out)
    _add(root, "topic_messages", second, 1)
    got = enrich.run_stream_hourly_volume(spark, root, out)
    arts = messages.news_articles(read_table(spark, src, "topic_messages"))
    total = arts.where("published_ts IS NOT NULL").count()
    assert got.agg({"messages": "sum"}).first()[0] == total


def test_post_state_stream_equals_batch_whatever_the_order(spark, scratch):
    src, root, out = data_root("sf0.01"), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    slices = _split(src, "post_listings", root, 3, replay_first=True)
    order = [2, 0, 3, 1]
    for step, i in enumerate(order):
        _add(root, "post_listings", slices[i], step)
        got = post_stream.run_stream_post_state_upsert(spark, root, out)
    batch = posts.post_current_state(read_table(spark, src, "post_listings"))
    assert_same_rows(multiset(got.collect(), batch.columns), multiset(batch.collect(), batch.columns))


def test_poll_restart_takes_each_article_once(spark, scratch):
    src, root, out = data_root("sf0.01"), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    first, second = _split(src, "news_responses", root, 2)
    second = second.slice(0, second.num_rows - 5)
    _add(root, "news_responses", first, 0)
    polls.run_news_poll_backfill_and_tail(spark, root, "20260301", out_dir=out)
    _add(root, "news_responses", second, 1)
    got = polls.run_news_poll_backfill_and_tail(spark, root, "20260301", out_dir=out)
    keys = [(r["response_id"], r["position"]) for r in got.collect()]
    assert len(keys) == len(set(keys))
    taken, _ = polls.poll_rows(read_table(spark, src, "news_responses"),
                               polls.validate_start_date("20260301"))
    assert set(keys) == {(r["response_id"], r["position"]) for r in taken.collect()}
    latest = polls.latest_published(spark, out)
    assert latest == taken.agg({"published_ts": "max"}).first()[0]


@pytest.mark.parametrize("bad", ["202603", "2026-03-01", "20260230", "２０２６０３０１", ""])
def test_poll_rejects_bad_start_dates_before_reading(bad):
    with pytest.raises(ValueError):
        polls.validate_start_date(bad)


def test_poller_runs_on_a_processing_time_trigger(spark, scratch):
    src, root, out = data_root("sf0.01"), os.path.join(scratch, "in"), os.path.join(scratch, "out")
    (first,) = _split(src, "news_responses", root, 1)
    _add(root, "news_responses", first, 0)
    query = polls.backfill_and_tail(spark, stream_table(spark, root, "news_responses"), "20260301",
                                    out, f"{out}/checkpoint", poll_seconds=1)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert query.lastProgress is not None
    finally:
        query.stop()
    assert polls.polled_articles(spark, out).count() > 0
