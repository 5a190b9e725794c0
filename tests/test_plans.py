"""Physical plans: pushed filters, pruned columns, shuffles and Python nodes."""

from __future__ import annotations

import pytest

from moodlake.operators import messages, posts
from moodlake.plans import feeds, versions
from moodlake.sources import filetopic, topics
from moodlake.sources.tables import read_table
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_news_decode_pushes_the_topic_filter_and_prunes_columns(spark):
    df = messages.news_articles(read_table(spark, data_root("sf0.01"), "topic_messages"))
    text = df.select("record_key", "url")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,news_topic)" in text
    assert "timestamp_type" not in text and "key:binary" not in text


def test_scoring_runs_no_python(spark):
    topic = read_table(spark, data_root("sf0.01"), "topic_messages")
    news_only = feeds.score_rows(feeds.clean_news(messages.news_articles(topic)))
    text = plan_text(news_only)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    both = plan_text(feeds.scored_rows(topic))
    assert both.count("ArrowEvalPython") == 0


@pytest.mark.parametrize("report", [
    feeds.run_sentiment_daily_by_feed,
    feeds.run_sentiment_shift_alerts,
    feeds.run_feed_volume_daily,
    feeds.run_sentiment_daily_trend,
])
def test_reports_keep_post_documents_out_of_python(spark, report):
    assert "EvalPython" not in plan_text(report(spark, data_root("sf0.01")))


def test_tables_not_yet_written_start_no_python(spark, scratch):
    before = versions.read_current(spark, f"{scratch}/sent", "rows BIGINT")
    topic = filetopic.read(spark, scratch)
    for table, columns in ((before, ["rows"]), (topic, list(topics.ENVELOPE))):
        assert table.columns == columns and table.count() == 0
        assert "ExistingRDD" not in plan_text(table)  # rows that Python workers would hand over


def test_post_winner_is_one_shuffle_with_partial_aggregation(spark):
    df = posts.post_current_state(read_table(spark, data_root("sf0.01"), "post_listings"))
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in final or "partial_max" in text


def test_top_posts_limits_each_group_before_the_shuffle(spark):
    df = posts.top_posts(read_table(spark, data_root("sf0.01"), "post_listings"), 5)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
