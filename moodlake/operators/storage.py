"""Operators over storage notifications: dedup and routing to jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators import messages

# Jobs started by new objects in each bucket, in the order they run.
NEWS_BUCKET = "raw-news-zone"
POSTS_BUCKET = "raw-reddit-zone"
CLEAN_BUCKET = "combined-clean"
CLEAN_OUTPUT_KEY = "clean_output_file.csv"
NEWS_JOBS = ("news_clean", "combine_feeds_clean")
POSTS_JOBS = ("post_clean", "combine_feeds_clean")
SCORE_JOBS = ("score_and_publish",)


def storage_event_dedup(events: DataFrame) -> DataFrame:
    """The first delivery (earliest time, then smallest id) of each sequencer."""
    first = F.min(F.struct("event_time", "event_id", "event_name", "bucket",
                           "object_key", "size"))
    agg = events.groupBy("sequencer").agg(first.alias("_f"),
                                          F.count(F.lit(1)).alias("deliveries"))
    return agg.select("sequencer", *[F.col(f"_f.{c}").alias(c) for c in (
        "event_id", "event_time", "event_name", "bucket", "object_key", "size")], "deliveries")


def storage_event_dispatch(events: DataFrame) -> DataFrame:
    """Jobs each notification starts; unknown buckets and keys are rejected, not errors."""
    lit_jobs = lambda names: F.array(*[F.lit(n) for n in names])
    bucket, key = F.col("bucket"), F.col("object_key")
    jobs = (F.when(bucket == NEWS_BUCKET, lit_jobs(NEWS_JOBS))
            .when(bucket == POSTS_BUCKET, lit_jobs(POSTS_JOBS))
            .when((bucket == CLEAN_BUCKET) & (key == CLEAN_OUTPUT_KEY), lit_jobs(SCORE_JOBS))
            .otherwise(F.array().cast("array<string>")))
    out = events.select("event_id", "bucket", "object_key", jobs.alias("jobs"))
    return out.withColumn("status", F.when(F.size("jobs") > 0, F.lit("started"))
                          .otherwise(F.lit("rejected")))


# Objects that landing makes: the bucket and the topic its keys start with.
LANDED_OBJECTS = ((NEWS_BUCKET, messages.NEWS_TOPIC), (POSTS_BUCKET, messages.POSTS_TOPIC))


def landing_reconcile(landing_keys: DataFrame, events: DataFrame) -> DataFrame:
    """(landing_key, status) where the topics and the raw zone disagree.

    ``missing``: a key of ``landing_keys`` without an object.  ``orphan``: an object that
    none of them explains.  An object exists unless its last notification (greatest
    sequencer, then greatest event_id) removed it.  Both sides meet in one aggregation.
    """
    number = "(0|[1-9][0-9]*)"
    ours = F.lit(False)
    for bucket, topic in LANDED_OBJECTS:
        ours = ours | ((F.col("bucket") == bucket) & F.col("object_key").rlike(f"\\A{topic}-{number}-{number}\\.csv\\z"))
    objects = events.where(ours).select(
        F.col("object_key").alias("landing_key"), F.lit(False).alias("expected"),
        F.struct("sequencer", "event_id", (~F.col("event_name").startswith("ObjectRemoved")).alias("exists"))
        .alias("event"))
    keys = landing_keys.select("landing_key", F.lit(True).alias("expected"),
                               F.lit(None).cast(objects.schema["event"].dataType).alias("event"))
    sides = keys.unionByName(objects).groupBy("landing_key").agg(
        F.max("expected").alias("expected"), F.coalesce(F.max("event")["exists"], F.lit(False)).alias("exists"))
    return sides.where(F.col("expected") != F.col("exists")).select(
        "landing_key", F.when(F.col("expected"), "missing").otherwise("orphan").alias("status"))
