"""Fetched data all the way to the scored table, and the file topic on its way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodlake.functions import scoring
from moodlake.operators import posts, responses
from moodlake.plans import collect
from moodlake.sources import filetopic
from moodlake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, multiset

COLUMNS = ["url", "public_post_comments", "Sentiments", "published_date"]


def test_offsets_have_no_gaps_over_several_calls(spark, scratch):
    for size, tasks in ((100, 7), (3, 2), (0, 1), (50, 5)):
        rows = spark.range(0, size, 1, tasks).select(F.lit(None).cast("binary").alias("key"),
                                                     F.col("id").cast("string").cast("binary").alias("value"))
        filetopic.publish(rows, "news_topic", scratch, partitions=4)
        filetopic.publish(rows, "reddit_topic", scratch, partitions=2)
    stored = filetopic.read(spark, scratch)
    held = (stored.groupBy("topic", "partition")
            .agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("last"),
                 F.min("offset").alias("first")).collect())
    assert len(held) == 6 and all(r.n == r.d == r.last + 1 and r.first == 0 for r in held)
    assert stored.where("topic = 'news_topic'").count() == 153


def expected(spark, root):
    articles, _ = responses.news_response_ingest(read_table(spark, root, "news_responses"))
    snapshot, _ = posts.post_listing_snapshot(read_table(spark, root, "post_listings"))
    rows = articles.select("url", F.col("description").alias("text"), F.col("published_at").alias("date")).unionAll(
        snapshot.select(*(F.when(F.col(c) != "", F.col(c)) for c in ("url", "title")), "time"))
    instant = F.coalesce(F.try_to_timestamp("date", F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")),
                         F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss")))
    return rows.select("url", F.col("text").alias(COLUMNS[1]),
                       scoring.sentiment(scoring.standin_logits("text")).alias("Sentiments"),
                       F.date_format(instant, "yyyy/MM/dd").alias("published_date"))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_each_row_fetched_is_scored_once(spark, scratch, name):
    got = collect.run_collect_and_score(spark, data_root(name), scratch)
    assert got.columns == COLUMNS
    assert_same_rows(multiset(got.collect(), COLUMNS), multiset(expected(spark, data_root(name)).collect(), COLUMNS))


def test_a_second_fetch_adds_to_the_first(spark, scratch):
    fetched = read_table(spark, data_root("odd"), "news_responses")
    listings = read_table(spark, data_root("odd"), "post_listings")
    first, second = ((fetched.where(f"response_id % 2 = {i}"), listings.where(f"listing_id % 2 = {i}"))
                     for i in (0, 1))
    collect.collect_and_score(*first, f"{scratch}/topics", f"{scratch}/scored")
    got = collect.collect_and_score(*second, f"{scratch}/topics", f"{scratch}/scored")
    assert_same_rows(multiset(got.collect(), COLUMNS),
                     multiset(expected(spark, data_root("odd")).collect(), COLUMNS))
