"""Ingest and export jobs at the edges: search responses to topic messages,
post listings to dated snapshots and CSV documents, the news topic to CSV,
and schema discovery over landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import codec
from moodlake.operators import messages, posts, responses
from moodlake.plans import sinks
from moodlake.schemas import POST_SNAPSHOT_COLUMNS
from moodlake.session import output_dir, prepare, run_dir
from moodlake.sources.tables import read_table
from moodlake.streaming.landing import split_landing

EXPORT_COLUMNS = ("title", "description", "url", "publishedAt")


def publish_messages(messages_df: DataFrame, topic_dir: str, kafka_servers: str | None = None
                     ) -> None:
    """Send (topic, key, value) rows to the topic: Kafka when servers are given,
    else append them to a file-backed topic folder."""
    if kafka_servers:
        (messages_df.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .save())
        return
    messages_df.write.mode("append").parquet(topic_dir)


def run_news_response_ingest(spark: SparkSession, root: str,
                             kafka_servers: str | None = None) -> DataFrame:
    """Article rows of accepted responses; rejects and one JSON message per
    article are written to a fresh run folder."""
    prepare(spark)
    base = run_dir(spark, "news_response_ingest")
    rows, rejects = responses.news_response_ingest(read_table(spark, root, "news_responses"))
    rows.write.mode("overwrite").parquet(f"{base}/articles")
    articles = spark.read.parquet(f"{base}/articles")
    sinks.replace_parquet(rejects, f"{base}/rejects")
    publish_messages(responses.to_news_messages(articles), f"{base}/news_topic", kafka_servers)
    return articles


def news_topic_export(topic_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the news topic replayed from its start."""
    decoded = messages.news_message_decode(topic_df)
    ok = decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "title", "description", "url",
        F.col("published_at").alias("publishedAt"))
    bad = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    return ok, bad


def run_news_topic_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Replay the news topic into a CSV table with header title,description,url,publishedAt."""
    prepare(spark)
    base = run_dir(spark, "news_topic_export")
    rows, rejects = news_topic_export(read_table(spark, root, "topic_messages"))
    rows = rows.checkpoint()
    sinks.write_csv(rows.select(*EXPORT_COLUMNS), f"{base}/csv")
    sinks.replace_parquet(rejects, f"{base}/rejects")
    return rows


def run_post_listing_snapshot(spark: SparkSession, root: str, community: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Dated snapshots, stored partitioned by run date; a date's rewrite replaces
    only that date."""
    base = f"{out_dir or output_dir(spark, root)}/post_snapshots"
    snapshot, rejects = posts.post_listing_snapshot(read_table(spark, root, "post_listings"),
                                                    community)
    sinks.overwrite_partitions(snapshot, f"{base}/by_date", "run_date")
    sinks.replace_parquet(rejects, f"{base}/rejects")
    return read_snapshots(spark, f"{base}/by_date")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshots, each run date as last written."""
    schema = ("id STRING, title STRING, author STRING, score BIGINT, upvote_ratio DOUBLE, "
              "number_of_comments BIGINT, time STRING, permalink STRING, url STRING, "
              "subreddit_id STRING, run_date STRING")
    return (sinks.read_partitions(spark, path, "run_date", schema)
            .select("run_date", *POST_SNAPSHOT_COLUMNS))


def run_post_csv_publish(spark: SparkSession, root: str, max_rows: int = 300,
                         kafka_servers: str | None = None) -> DataFrame:
    """CSV documents of each run date's snapshot, sent as messages on the posts topic."""
    prepare(spark)
    base = run_dir(spark, "post_csv_publish")
    snapshot, _ = posts.post_listing_snapshot(read_table(spark, root, "post_listings"))
    docs = posts.post_csv_documents(snapshot, max_rows)
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    stored = spark.read.parquet(f"{base}/documents")
    publish_messages(stored.select(F.lit(messages.POSTS_TOPIC).alias("topic"),
                                   F.lit(None).cast("binary").alias("key"),
                                   F.encode("body", "UTF-8").alias("value")),
                     f"{base}/reddit_topic", kafka_servers)
    return stored


def lower_case_names(names: list[str]) -> list[str]:
    """Lower-cased names; names that collide get a numeric suffix."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        low = name.lower()
        seen[low] = seen.get(low, 0) + 1
        out.append(low if seen[low] == 1 else f"{low}_{seen[low]}")
    return out


def discover_json_table(spark: SparkSession, path: str):
    """Infer the schema of JSON-lines files and read them with lower-cased names.

    Keys that differ only in case are distinct JSON fields, so the schema is
    inferred with case-sensitive names and each field is then taken by its
    exact name through a VARIANT path, whose lookups are always case-sensitive.
    """
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        schema = spark.read.json(path).schema
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    parsed = spark.read.text(path).select(F.try_parse_json("value").alias("_v"))
    names = lower_case_names([f.name for f in schema.fields])
    cols = [F.try_variant_get("_v", "$['" + f.name.replace("'", "\\'") + "']",
                              f.dataType.simpleString()).alias(n)
            for f, n in zip(schema.fields, names)]
    return parsed.select(*cols)


def run_schema_discovery(spark: SparkSession, root: str, view: str = "raw_news") -> DataFrame:
    """Land the news topic's decodable bodies as JSON lines, infer their schema,
    read them with lower-cased column names and register them as a view."""
    prepare(spark)
    base = run_dir(spark, "schema_discovery")
    distinct = messages.distinct_messages(read_table(spark, root, "topic_messages"),
                                          messages.NEWS_TOPIC).withColumnRenamed("arrival",
                                                                                 "timestamp")
    landed, _ = split_landing(distinct)
    objects = landed.where(codec.json_object_reason(F.encode("body", "UTF-8")).isNull())
    # One JSON object per line: JSON text holds no raw line breaks.
    objects.select(F.regexp_replace("body", "[\r\n]", " ").alias("value")) \
        .write.mode("overwrite").text(f"{base}/raw")
    table = discover_json_table(spark, f"{base}/raw")
    table.createOrReplaceTempView(view)
    return table
