"""Backfill-and-tail of landed search responses.

The start date is checked before anything is read.  Responses are read as a
stream; every micro-batch takes the articles of accepted responses published
at or after the start date (rejects go to their own folder), and records the
greatest publication instant taken so far, the cursor a poller advances to.
Restarting from the checkpoint takes each (response_id, position) once.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import dates
from moodlake.operators import responses
from moodlake.session import prepare, run_dir
from moodlake.sources.tables import stream_table
from moodlake.streaming.common import batch_path, read_parquet_or_none, run_to_end, with_trigger

POLL_COLUMNS = ("response_id", "position", "title", "description", "url", "published_at",
                "published_ts")


def validate_start_date(start_date: str) -> dt.datetime:
    """Start of a yyyyMMdd run date in UTC; anything else raises ValueError."""
    if not isinstance(start_date, str) or not re.fullmatch(r"[0-9]{8}", start_date):
        raise ValueError(f"start date must be eight digits yyyyMMdd, got {start_date!r}")
    try:
        day = dt.datetime.strptime(start_date, "%Y%m%d")
    except ValueError as err:
        raise ValueError(f"start date {start_date!r} is not a real date") from err
    return day.replace(tzinfo=dt.timezone.utc)


def poll_rows(batch: DataFrame, start: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(articles published since ``start``, rejected responses) of a batch."""
    rows, rejects = responses.news_response_ingest(batch)
    start_ts = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    taken = (rows.withColumn("published_ts", dates.parse_instant("published_at"))
             .where(F.col("published_ts") >= start_ts))
    return taken.select(*POLL_COLUMNS), rejects


def backfill_and_tail(spark: SparkSession, stream: DataFrame, start_date: str, out_dir: str,
                      checkpoint: str, poll_seconds: int | None = None):
    start = validate_start_date(start_date)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        taken, rejects = poll_rows(batch, start)
        taken = taken.persist()
        try:
            taken.write.mode("overwrite").parquet(batch_path(f"{out_dir}/articles", batch_id))
            rejects.write.mode("overwrite").parquet(batch_path(f"{out_dir}/rejects", batch_id))
            (taken.agg(F.max("published_ts").alias("latest_published"))
             .write.mode("overwrite").parquet(batch_path(f"{out_dir}/cursor", batch_id)))
        finally:
            taken.unpersist()

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("news_poll"))
    return with_trigger(writer, poll_seconds).start()


def polled_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every article taken so far: all committed micro-batch folders."""
    table = read_parquet_or_none(spark, f"{out_dir}/articles")
    if table is None:
        return spark.createDataFrame([], "response_id BIGINT, position INT, title STRING, "
                                         "description STRING, url STRING, published_at STRING, "
                                         "published_ts TIMESTAMP")
    return table.select(*POLL_COLUMNS)


def latest_published(spark: SparkSession, out_dir: str):
    """The greatest publication instant taken so far, or None."""
    cursors = read_parquet_or_none(spark, f"{out_dir}/cursor")
    if cursors is None:
        return None
    return cursors.agg(F.max("latest_published")).first()[0]


def run_news_poll_backfill_and_tail(spark: SparkSession, root: str, start_date: str = "20260301",
                                    poll_seconds: int | None = None,
                                    out_dir: str | None = None) -> DataFrame:
    """Drain landed responses since ``start_date`` (or keep polling every
    ``poll_seconds``); returns the articles taken."""
    prepare(spark)
    validate_start_date(start_date)
    base = out_dir or run_dir(spark, "news_poll")
    query = backfill_and_tail(spark, stream_table(spark, root, "news_responses"), start_date,
                              base, f"{base}/checkpoint", poll_seconds)
    if poll_seconds is None:
        run_to_end(query)
    return polled_articles(spark, base)
