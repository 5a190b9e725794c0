"""Streaming enrichment: both topics through decoding, cleaning, combining and
scoring into an append-only scored table, plus streaming roll-ups.

``sentiment_stream_enrich`` appends each micro-batch's scored rows and
rejects under its batch id and then refreshes the dashboard tables from the
scored table.  ``stream_daily_trend`` and ``stream_hourly_volume`` keep their
counts in the state store with no watermark, so a row arriving late, however
late, still updates its day or hour; each micro-batch writes only the groups
it changed, and the current table takes each group's latest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import codec, dates, text
from moodlake.operators import messages, reports
from moodlake.plans import feeds
from moodlake.schemas import SCORED_COLUMNS
from moodlake.session import prepare, run_dir
from moodlake.sources.tables import stream_table
from moodlake.sources.topics import topic_stream
from moodlake.streaming.common import batch_path, read_parquet_or_none, run_to_end, with_trigger


def _distinct_stream(stream: DataFrame, topics: list[str] | None = None) -> DataFrame:
    src = stream if topics is None else stream.where(F.col("topic").isin(*topics))
    return (src.dropDuplicates(["topic", "partition", "offset"])
            .withColumnRenamed("timestamp", "arrival"))


def decode_both(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded news messages, checked post documents) of distinct messages."""
    news = messages.decode_news(msgs.where(F.col("topic") == messages.NEWS_TOPIC))
    docs = messages.split_post_documents(msgs.where(F.col("topic") == messages.POSTS_TOPIC))
    return news, docs


def scored_from_decoded(news: DataFrame, docs: DataFrame) -> DataFrame:
    """Scored rows (stand-in scorer) of decoded news and checked post documents."""
    clean_news = feeds.clean_news(news.where(F.col("reason").isNull()))
    clean_posts = feeds.clean_posts(messages.post_records(docs))
    combined = dates.format_dates(clean_news.unionByName(clean_posts), "published_date")
    return feeds.score_rows(combined).select(*SCORED_COLUMNS)


def scored_from_messages(msgs: DataFrame) -> DataFrame:
    """Scored rows of distinct messages (both topics), stand-in scorer."""
    return scored_from_decoded(*decode_both(msgs))


def rejects_from_decoded(msgs: DataFrame, news: DataFrame, docs: DataFrame) -> DataFrame:
    """Undecodable distinct messages with the reasons of the reject summary."""
    other = (msgs.where(~F.col("topic").isin(messages.NEWS_TOPIC, messages.POSTS_TOPIC))
             .select("topic", "partition", "offset", F.lit(codec.UNKNOWN_TOPIC).alias("reason")))
    return (news.select("topic", "partition", "offset", "reason")
            .unionByName(docs.select("topic", "partition", "offset", "reason"))
            .unionByName(other).where(F.col("reason").isNotNull()))


def enrich_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                  poll_seconds: int | None = None):
    """Start the enrichment query; returns the StreamingQuery."""
    distinct = _distinct_stream(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Drop copies, decode and parse once; all outputs read the results.
        batch.persist()
        news, docs = decode_both(batch)
        news, docs = news.drop("value").persist(), docs.drop("value").persist()
        try:
            scored_from_decoded(news, docs).write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/scored", batch_id))
            rejects_from_decoded(batch, news, docs).write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/rejects", batch_id))
        finally:
            news.unpersist()
            docs.unpersist()
            batch.unpersist()
        added = spark.read.parquet(batch_path(f"{out_dir}/scored", batch_id))
        if not added.isEmpty():
            feeds.dashboard_refresh_job(spark, read_scored(spark, out_dir), f"{out_dir}/dashboard")

    writer = (distinct.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("sentiment_enrich"))
    return with_trigger(writer, poll_seconds).start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """The appended scored table: every committed micro-batch folder."""
    table = read_parquet_or_none(spark, f"{out_dir}/scored")
    if table is None:
        return spark.createDataFrame([], "record_key STRING, url STRING, public_post_comments "
                                         "STRING, Sentiments STRING, published_date STRING")
    return table.select(*SCORED_COLUMNS)


def run_sentiment_stream_enrich(spark: SparkSession, root: str, out_dir: str | None = None,
                                kafka_servers: str | None = None) -> DataFrame:
    """Drain both topics (Kafka, or the topic_messages table under ``root``)
    into the appended scored table and return it."""
    prepare(spark)
    base = out_dir or run_dir(spark, "stream_enrich")
    run_to_end(enrich_stream(spark, topic_stream(spark, root, kafka_servers), base,
                             f"{base}/checkpoint"))
    return read_scored(spark, base)


def _updates_to_folder(aggregated: DataFrame, out_dir: str, checkpoint: str, name: str,
                       poll_seconds: int | None):
    """Write each micro-batch's changed groups (update mode) under its batch id.

    Only groups whose counts changed are written, so a batch costs time in
    proportion to what it touched, not to the whole history of groups.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out_dir}/updates", batch_id))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    return with_trigger(writer, poll_seconds).start()


def current_counts(spark: SparkSession, out_dir: str, keys: list[str], value: str,
                   schema: str) -> DataFrame:
    """The current table: for each key, the count of the latest batch that changed it."""
    updates = read_parquet_or_none(spark, f"{out_dir}/updates")
    if updates is None:
        return spark.createDataFrame([], schema)
    return updates.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


def daily_trend_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                       poll_seconds: int | None = None):
    scored = scored_from_messages(_distinct_stream(stream, [messages.NEWS_TOPIC,
                                                            messages.POSTS_TOPIC]))
    return _updates_to_folder(reports.sentiment_daily_trend(scored), out_dir, checkpoint,
                              "stream_daily_trend", poll_seconds)


def hourly_volume_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                         poll_seconds: int | None = None):
    decoded = messages.decode_news(_distinct_stream(stream, [messages.NEWS_TOPIC]))
    rows = decoded.where(F.col("reason").isNull() & F.col("published_ts").isNotNull())
    counts = (rows.select(F.date_trunc("hour", "published_ts").alias("hour"),
                          text.url_host("url").alias("host"))
              .groupBy("hour", "host").agg(F.count(F.lit(1)).alias("messages")))
    return _updates_to_folder(counts, out_dir, checkpoint, "stream_hourly_volume",
                              poll_seconds)


def run_stream_daily_trend(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    prepare(spark)
    base = out_dir or run_dir(spark, "stream_daily_trend")
    run_to_end(daily_trend_stream(stream_table(spark, root, "topic_messages"), base,
                                  f"{base}/checkpoint"))
    return current_counts(spark, base, ["published_date", "Sentiments"], "rows",
                          "published_date STRING, Sentiments STRING, rows BIGINT")


def run_stream_hourly_volume(spark: SparkSession, root: str,
                             out_dir: str | None = None) -> DataFrame:
    prepare(spark)
    base = out_dir or run_dir(spark, "stream_hourly_volume")
    run_to_end(hourly_volume_stream(stream_table(spark, root, "topic_messages"), base,
                                    f"{base}/checkpoint"))
    return current_counts(spark, base, ["hour", "host"], "messages",
                          "hour TIMESTAMP, host STRING, messages BIGINT")
