"""Decoding topic messages: news JSON articles and post snapshot CSV documents.

A message is identified by (topic, partition, offset); a redelivered message
is a copy with the same identity.  Copies collapse in one hash aggregation
(partial aggregation on the map side), which also keeps the earliest delivery
time as ``arrival``.  Decoding is a row-wise projection of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions import codec
from moodlake.functions.csvdoc import csv_records
from moodlake.functions.dates import parse_instant
from moodlake.schemas import POST_HEADER, POST_SNAPSHOT_COLUMNS

NEWS_TOPIC = "news_topic"
POSTS_TOPIC = "reddit_topic"


def distinct_messages(topic_df: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per distinct (topic, partition, offset), with the earliest
    delivery time as ``arrival``.  ``topic`` keeps one topic (pushed to the scan)."""
    src = topic_df if topic is None else topic_df.where(F.col("topic") == topic)
    return (src.groupBy("topic", "partition", "offset", "value")
            .agg(F.min("timestamp").alias("arrival")))


def decode_news(messages: DataFrame) -> DataFrame:
    """Decode distinct news messages into article fields.

    Adds ``record_key``, ``reason`` (NULL when the body is one JSON object),
    ``title``, ``description``, ``url``, ``published_at`` (fields named exactly
    so; absent or JSON null gives NULL) and ``published_ts``, the parsed
    ISO-8601 instant.

    The decoded fields come out of a one-element ``inline`` generator.  The
    optimizer cannot push a filter on a generator's output below it, so a
    later filter such as ``reason IS NULL`` is applied to the decoded row
    instead of being copied, with the JSON parse inside it, below the dedup.
    Each body is therefore parsed once.
    """
    staged = (messages
              .withColumn("_text", codec.body_text("value"))
              .withColumn("_json", codec.parse_single_json("_text")))
    reason = codec.json_object_reason("value", "_text", "_json")
    ok = reason.isNull()
    fields = {"title": "title", "description": "description", "url": "url",
              "published_at": "publishedAt"}
    decoded = F.struct(reason.alias("reason"),
                       *[F.when(ok, F.try_variant_get("_json", f"$[0].{src}", "string")).alias(dst)
                         for dst, src in fields.items()])
    out = staged.select(
        codec.record_key("topic", "partition", "offset").alias("record_key"),
        "topic", "partition", "offset", "arrival",
        F.inline(F.array(decoded)))
    return out.withColumn("published_ts", parse_instant("published_at"))


NEWS_DECODE_COLUMNS = ("record_key", "partition", "offset", "reason", "title",
                       "description", "url", "published_at", "published_ts")


def news_message_decode(topic_df: DataFrame) -> DataFrame:
    """Each distinct news-topic message decoded, with a reason when it cannot be."""
    return decode_news(distinct_messages(topic_df, NEWS_TOPIC)).select(*NEWS_DECODE_COLUMNS)


def news_articles(topic_df: DataFrame) -> DataFrame:
    """Decodable news messages only (reason NULL), one per record_key, with arrival."""
    decoded = decode_news(distinct_messages(topic_df, NEWS_TOPIC))
    return decoded.where(F.col("reason").isNull()).drop("reason")


def split_post_documents(messages: DataFrame) -> DataFrame:
    """Check and parse distinct post messages holding snapshot CSV documents.

    Adds ``reason`` ('no_body', 'invalid_utf8', 'bad_header', 'bad_csv' or
    NULL) and ``records``, an array of ten-field records for valid documents.
    They come out of a generator for the same reason as in ``decode_news``.
    """
    staged = (messages.withColumn("_text", codec.body_text("value"))
              .withColumn("_first", F.substring_index("_text", "\n", 1))
              .withColumn("_header", F.regexp_replace("_first", "\r\\z", "")))
    header_ok = (~codec.empty_body("value") & codec.utf8_valid("value")
                 & (F.col("_header") == F.lit(POST_HEADER)))
    staged = staged.withColumn("_rest", F.when(header_ok, F.expr("substr(_text, length(_first) + 2)")))
    staged = staged.withColumn("_records", csv_records(F.col("_rest"), len(POST_SNAPSHOT_COLUMNS)))
    reason = (F.when(codec.empty_body("value"), F.lit(codec.NO_BODY))
              .when(~codec.utf8_valid("value"), F.lit(codec.INVALID_UTF8))
              .when(F.col("_header") != F.lit(POST_HEADER), F.lit(codec.BAD_HEADER))
              .when(F.col("_records").isNull(), F.lit(codec.BAD_CSV)))
    return staged.select(*messages.columns, F.inline(F.array(
        F.struct(F.col("_records").alias("records"), reason.alias("reason")))))


def post_records(documents: DataFrame) -> DataFrame:
    """One row per CSV record of valid post documents.

    ``record_key`` is '{topic}-{partition}-{offset}#{n}', n the 1-based record
    number; the ten snapshot fields are kept as text.
    """
    valid = documents.where(F.col("reason").isNull())
    exploded = valid.select("topic", "partition", "offset", "arrival",
                            F.posexplode("records").alias("_pos", "_rec"))
    return exploded.select(
        F.format_string("%s-%d-%d#%d", "topic", "partition", "offset",
                        F.col("_pos") + 1).alias("record_key"),
        "topic", "partition", "offset", "arrival",
        *[F.get("_rec", i).alias(name) for i, name in enumerate(POST_SNAPSHOT_COLUMNS)])


def reject_summary(topic_df: DataFrame) -> DataFrame:
    """Undecodable messages per topic and reason; each distinct message once."""
    messages = distinct_messages(topic_df).drop("arrival")
    news = decode_news(messages.where(F.col("topic") == NEWS_TOPIC).withColumn("arrival", F.lit(None)))
    posts = split_post_documents(messages.where(F.col("topic") == POSTS_TOPIC))
    other = (messages.where(~F.col("topic").isin(NEWS_TOPIC, POSTS_TOPIC))
             .withColumn("reason", F.lit(codec.UNKNOWN_TOPIC)))
    reasons = (news.select("topic", "reason")
               .unionByName(posts.select("topic", "reason"))
               .unionByName(other.select("topic", "reason")))
    return (reasons.where(F.col("reason").isNotNull())
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages")))


def redelivery_audit(topic_df: DataFrame) -> DataFrame:
    """Deliveries, distinct messages and copies per topic partition."""
    per_offset = (topic_df.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("copies").alias("deliveries"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("copies") > 1, True)).alias("redelivered"),
                 F.max("copies").alias("max_copies"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset")))
