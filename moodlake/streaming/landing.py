"""Landing topic messages: each body stored unchanged under its landing key.

The topic is consumed from its earliest offset when no checkpoint exists.
Redelivered copies are dropped by a streaming dedup on (topic, partition,
offset), whose keys live in the state store, so a copy arriving in a later
micro-batch or after a restart still lands only once.  Bodies that are NULL
or not valid UTF-8 go to a rejects folder with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import codec
from moodlake.session import prepare, run_dir
from moodlake.sources.topics import topic_stream
from moodlake.streaming.common import batch_path, run_to_end, with_trigger

LANDED_COLUMNS = ("landing_key", "topic", "partition", "offset", "body", "timestamp")


def split_landing(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, rejects) of distinct messages: an empty body lands, NULL or
    invalid UTF-8 does not."""
    ok = F.col("value").isNotNull() & F.coalesce(codec.utf8_valid("value"), F.lit(False))
    landed = messages.where(ok).select(
        codec.landing_key("topic", "partition", "offset").alias("landing_key"),
        "topic", "partition", "offset", codec.body_text("value").alias("body"), "timestamp")
    reason = F.when(F.col("value").isNull(), F.lit(codec.NO_BODY)).otherwise(
        F.lit(codec.INVALID_UTF8))
    rejects = messages.where(~ok).select("topic", "partition", "offset", reason.alias("reason"))
    return landed, rejects


def land_topic(stream: DataFrame, topic: str, out_dir: str, checkpoint: str,
               poll_seconds: int | None = None):
    """Start the landing query of one topic; returns the StreamingQuery."""
    deduped = (stream.where(F.col("topic") == topic)
               .dropDuplicates(["topic", "partition", "offset"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both outputs read it; the dedup runs once
        try:
            landed, rejects = split_landing(batch)
            landed.write.mode("overwrite").parquet(batch_path(f"{out_dir}/landed", batch_id))
            rejects.write.mode("overwrite").parquet(batch_path(f"{out_dir}/rejects", batch_id))
        finally:
            batch.unpersist()

    writer = (deduped.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(f"land_{topic}"))
    return with_trigger(writer, poll_seconds).start()


def run_topic_landing(spark: SparkSession, root: str, topic: str,
                      out_dir: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Drain ``topic`` (from Kafka, or the topic_messages table under ``root``)
    into landed files; return them."""
    prepare(spark)
    base = out_dir or run_dir(spark, f"landing_{topic}")
    source = topic_stream(spark, root, kafka_servers, [topic])
    run_to_end(land_topic(source, topic, base, f"{base}/checkpoint"))
    return read_landed(spark, base)


LANDED = ("landing_key STRING, topic STRING, partition INT, offset BIGINT, "
          "body STRING, timestamp TIMESTAMP")


def landed_messages(landed: DataFrame) -> DataFrame:
    """Landed bodies as distinct messages, ready to be decoded."""
    return landed.select("topic", "partition", "offset", F.encode("body", "UTF-8").alias("value"),
                         F.col("timestamp").alias("arrival"))


def read_landed(spark: SparkSession, base: str) -> DataFrame:
    return (spark.read.schema(LANDED)
            .option("recursiveFileLookup", "true").parquet(f"{base}/landed"))


def run_news_topic_landing(spark: SparkSession, root: str) -> DataFrame:
    return run_topic_landing(spark, root, "news_topic")


def run_post_topic_landing(spark: SparkSession, root: str) -> DataFrame:
    return run_topic_landing(spark, root, "reddit_topic")
