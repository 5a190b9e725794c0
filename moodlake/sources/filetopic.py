"""A message topic kept in files, for use without a broker.

``publish`` gives each message a partition and the next offset in it, without gaps, and
appends it to the ``topic_messages`` table below a folder.  The table has the envelope
columns of a Kafka topic, so batch jobs and streams consume it like any other.  One
publisher may write to a folder at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.schemas import TOPIC_MESSAGES
from moodlake.session import drop_stage, run_dir, write_stage
from moodlake.sources.tables import empty_table, table_path
from moodlake.streaming.common import read_parquet_or_none

CREATE_TIME = 0  # timestamp_type of messages stamped by their publisher


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All messages published below ``folder``; none before the first."""
    stored = read_parquet_or_none(spark, table_path(folder, "topic_messages"))
    return empty_table(spark, TOPIC_MESSAGES) if stored is None else stored


def publish(messages: DataFrame, topic: str, folder: str, partitions: int = 6) -> None:
    """Append (key, value) rows as messages of ``topic`` below ``folder``.

    Each task deals its messages out to the partitions in turn; its offsets follow
    those of the tasks before it and of earlier calls.  No message is shuffled.
    """
    spark = messages.sparkSession
    staging = run_dir(spark, "publish")
    numbered = write_stage(messages.select("key", "value", F.monotonically_increasing_id().alias("_id")), staging)
    # Ids count up by one within a task; the task's number is above the lower 33 bits.
    task, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    dealt = (numbered.withColumn("_task", task)
             .withColumn("partition", F.pmod(place + task, F.lit(partitions)).cast("int"))
             .withColumn("_turn", F.floor(place / partitions)))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    ends = (read(spark, folder).where(F.col("topic") == topic)
            .groupBy("partition").agg((F.max("offset") + 1).alias("_end")))
    starts = (dealt.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_count"))
              .withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
              .join(ends, "partition", "left")
              .select("partition", "_task", (F.coalesce("_end", F.lit(0)) + F.col("_before")).alias("_start"))
              .checkpoint())
    sent = dealt.join(starts, ["partition", "_task"]).select(
        F.lit(topic).alias("topic"), "partition", (F.col("_start") + F.col("_turn")).alias("offset"),
        "key", "value", F.current_timestamp().alias("timestamp"), F.lit(CREATE_TIME).alias("timestamp_type"))
    sent.write.mode("append").parquet(table_path(folder, "topic_messages"))
    drop_stage(spark, staging)
