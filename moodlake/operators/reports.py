"""Dashboard roll-ups of the combined and scored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEWS_KEY_PREFIX = "news_topic-"


def feed_of(record_key: str = "record_key") -> Column:
    """'news' for news record keys, else 'posts'."""
    return F.when(F.col(record_key).startswith(NEWS_KEY_PREFIX), F.lit("news")).otherwise(
        F.lit("posts"))


def sentiment_daily_trend(scored: DataFrame) -> DataFrame:
    """Scored rows per publication day and label, NULLs as their own groups."""
    return scored.groupBy("published_date", "Sentiments").agg(F.count(F.lit(1)).alias("rows"))


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Scored rows per label and each label's share of all scored rows."""
    counts = scored.groupBy("Sentiments").agg(F.count(F.lit(1)).alias("rows"))
    # At most four rows (three labels and NULL), so one window is bounded.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("Sentiments", "rows", (F.col("rows") / total).alias("share"))


def sentiment_daily_by_feed(scored: DataFrame) -> DataFrame:
    """The daily label counts split into news and posts."""
    return (scored.withColumn("feed", feed_of())
            .groupBy("feed", "published_date", "Sentiments")
            .agg(F.count(F.lit(1)).alias("rows")))


def feed_volume_daily(combined: DataFrame) -> DataFrame:
    """Rows and distinct urls per feed and publication day."""
    return (combined.withColumn("feed", feed_of())
            .groupBy("feed", "published_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("url").alias("distinct_urls")))


def sentiment_weekly_trend(scored: DataFrame) -> DataFrame:
    """Scored rows per ISO week (starting Monday) of publication and label.

    A coarser grain of the daily trend for long ranges; rows without a
    parsable publication day form the NULL week.
    """
    day = F.to_date(F.col("published_date"), "yyyy/MM/dd")
    return (scored.withColumn("week_start", F.to_date(F.date_trunc("week", day)))
            .groupBy("week_start", "Sentiments").agg(F.count(F.lit(1)).alias("rows")))


def sentiment_shift_alerts(scored: DataFrame, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose share of negative rows lies far above that of the ``window`` days before.

    ``z`` is the difference in standard errors of the day's share; an alert needs at least
    ``threshold`` of them.  Days without rows count neither for nor against the baseline.
    ``z`` is NULL where the baseline is empty, all negative or free of negative rows.
    """
    # Rows without a label are left uncounted, not filtered: a filter would score each text again.
    daily = (scored.groupBy("published_date")
             .agg(F.count("Sentiments").alias("day_rows"),
                  F.count_if(F.col("Sentiments") == "Negative").alias("_negative"))
             .where("published_date IS NOT NULL AND day_rows > 0")
             .withColumn("_day", F.unix_date(F.to_date("published_date", "yyyy/MM/dd"))))
    # One row per calendar day, so the window stays small however many rows are scored.
    before = Window.orderBy("_day").rangeBetween(-window, -1)
    share, base = F.col("negative_share"), F.col("baseline_share")
    error = F.sqrt(base * (1 - base) / F.col("day_rows"))
    return (daily.withColumn("negative_share", F.col("_negative") / F.col("day_rows"))
            .withColumn("baseline_rows", F.coalesce(F.sum("day_rows").over(before), F.lit(0)))
            .withColumn("baseline_share", F.try_divide(F.sum("_negative").over(before), F.col("baseline_rows")))
            .withColumn("z", F.when((base > 0) & (base < 1), (share - base) / error))
            .select("published_date", "day_rows", "negative_share", "baseline_rows", "baseline_share", "z",
                    F.coalesce(F.col("z") >= threshold, F.lit(False)).alias("alert")))
