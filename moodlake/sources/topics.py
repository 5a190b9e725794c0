"""Topic sources: a Kafka topic or a file-backed envelope table.

Both give the envelope columns the jobs read (topic, partition, offset, key,
value, timestamp, timestamp_type).  With Kafka, a query without a checkpoint
starts from the earliest offset and later resumes from the offsets its
checkpoint committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.sources.tables import stream_table

ENVELOPE = ("topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type")


def kafka_stream(spark: SparkSession, servers: str, topics: list[str],
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream one or more Kafka topics from the earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().withColumnRenamed("timestampType", "timestamp_type").select(*ENVELOPE)


def kafka_batch(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """Read one or more Kafka topics from their start to their current end."""
    df = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return df.withColumnRenamed("timestampType", "timestamp_type").select(*ENVELOPE)


def topic_stream(spark: SparkSession, root: str | None = None, servers: str | None = None,
                 topics: list[str] | None = None) -> DataFrame:
    """The topic envelope stream: Kafka when ``servers`` is given, else the
    file-backed ``topic_messages`` table below ``root``."""
    if servers:
        return kafka_stream(spark, servers, topics or ["news_topic", "reddit_topic"])
    if root is None:
        raise ValueError("give either Kafka servers or the folder of the topic table")
    return stream_table(spark, root, "topic_messages")
