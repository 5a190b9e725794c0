"""The whole way from fetched data to the scored table.

Articles and post snapshots are published to their topics, consumed from the earliest
offset, landed body by body, cleaned from catalog tables over what has landed, combined
and labelled.  The scored table is replaced only when every accepted article and every
valid snapshot row has arrived in it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import dates
from moodlake.operators import messages, posts, responses
from moodlake.plans import feeds, sinks, versions
from moodlake.session import output_dir, prepare, run_dir, write_stage
from moodlake.sources import filetopic
from moodlake.sources.tables import keep_table, read_table, stream_table
from moodlake.streaming.common import run_to_end
from moodlake.streaming.landing import LANDED, land_topic, landed_messages

TOPICS = (messages.NEWS_TOPIC, messages.POSTS_TOPIC)


def publish_fetched(fetched: DataFrame, listings: DataFrame, folder: str, max_rows: int = 300) -> int:
    """Publish articles as JSON and post snapshots as CSV documents; returns how many
    articles and snapshot rows they hold.  Failed responses and rows with an invalid
    run date go to ``<folder>/rejects``."""
    articles, failed = responses.news_response_ingest(fetched)
    snapshot, misdated = posts.post_listing_snapshot(listings)
    sinks.replace_parquet(failed, f"{folder}/rejects/responses")
    sinks.replace_parquet(misdated, f"{folder}/rejects/listings")
    documents = write_stage(posts.post_csv_documents(snapshot, max_rows),
                            f"{run_dir(fetched.sparkSession, 'collect')}/documents")
    filetopic.publish(responses.to_news_messages(articles), messages.NEWS_TOPIC, folder)
    filetopic.publish(documents.select(F.lit(None).cast("binary").alias("key"),
                                       F.encode("body", "UTF-8").alias("value")), messages.POSTS_TOPIC, folder)
    return articles.count() + (documents.agg(F.sum("n_rows")).first()[0] or 0)


def consume(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Land what both topics hold beyond what landed before; the catalog table of each."""
    tables = {}
    for topic in TOPICS:
        base = f"{folder}/landing/{topic}"
        run_to_end(land_topic(stream_table(spark, folder, "topic_messages"), topic, base, f"{base}/checkpoint"))
        name = f"landed_{topic}_{hashlib.sha256(base.encode()).hexdigest()[:16]}"
        tables[topic] = keep_table(spark, name, f"{base}/landed", LANDED)
    return tables


def clean_landed(tables: dict[str, DataFrame]) -> DataFrame:
    """Both feeds' landed messages in the common columns.

    CSV has no two ways to write nothing, so a post's empty text or url becomes NULL.
    """
    news = messages.decode_news(landed_messages(tables[messages.NEWS_TOPIC]))
    documents = messages.split_post_documents(landed_messages(tables[messages.POSTS_TOPIC]))
    post_rows = feeds.clean_posts(messages.post_records(documents)).replace(
        "", None, ["url", feeds.TEXT_COLUMN])
    combined = feeds.clean_news(news.where(F.col("reason").isNull())).unionByName(post_rows)
    return dates.format_dates(combined, "published_date")


def collect_and_score(fetched: DataFrame, listings: DataFrame, folder: str, out_dir: str) -> DataFrame:
    """Send fetched responses and listings the whole way; returns the new scored table.

    Topics, landed bodies and consumer positions live in ``folder``.  Another call with
    newly fetched data publishes and lands only that, then scores everything landed.
    """
    spark = fetched.sparkSession
    before = versions.read_current(spark, f"{folder}/sent", "rows BIGINT").agg(F.sum("rows")).first()[0] or 0
    sent = before + publish_fetched(fetched, listings, folder)
    sinks.replace_parquet(spark.range(1).select(F.lit(sent).cast("long").alias("rows")), f"{folder}/sent")
    combined = write_stage(clean_landed(consume(spark, folder)), f"{run_dir(spark, 'collect')}/combined")
    arrived = combined.count()
    if arrived != sent:
        raise RuntimeError(f"{arrived} of {sent} rows sent have arrived; the scored table stays as it was")
    return feeds.publish_scored(spark, combined, out_dir)


def run_collect_and_score(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All responses and listings sent through fresh topics; returns the scored table."""
    prepare(spark)
    scored = collect_and_score(
        read_table(spark, root, "news_responses"), read_table(spark, root, "post_listings"),
        run_dir(spark, "collected"), f"{out_dir or output_dir(spark, root)}/collected")
    return scored.select("url", feeds.TEXT_COLUMN, feeds.LABEL_COLUMN, "published_date")
