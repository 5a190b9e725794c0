"""The feed jobs: clean each feed, combine, score, publish, refresh the dashboard.

Stage by stage:

1. ``news_clean`` / ``post_clean`` map decodable messages of a topic to the
   common columns and replace only that feed's folder below the clean root
   (an empty run leaves the feed empty); undecodable messages are quarantined.
2. ``combine_feeds_clean`` reads every feed folder (UNION ALL, duplicates
   kept), rewrites ``published_date`` as yyyy/MM/dd and replaces the combined
   table and its CSV export, unless there is no input at all.
3. ``score_and_publish`` labels every combined row and publishes the scored
   table and CSV only when every input row got exactly one prediction.
4. ``dashboard_refresh`` replaces the serving table in full under a fresh
   refresh id and rebuilds the label and daily roll-ups from the same rows.

Cleaning and combining are row-wise: no shuffle beyond the message dedup.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import dates, scoring
from moodlake.operators import messages, reports
from moodlake.plans import sinks, versions
from moodlake.schemas import COMMON, COMMON_COLUMNS, COMMON_KEYED_COLUMNS, SCORED, SCORED_COLUMNS
from moodlake.session import drop_stage, output_dir, prepare, run_dir, write_stage
from moodlake.sources.tables import empty_table, read_table

TEXT_COLUMN = "public_post_comments"
LABEL_COLUMN = "Sentiments"
NEWS_FEED = "news"
POSTS_FEED = "posts"


# --- mappings -------------------------------------------------------------------

def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Select ``(source, target, type)`` triples, casting with ``try_cast``."""
    return df.select(*[F.col(src).try_cast(t).alias(dst) for src, dst, t in mapping])


NEWS_MAPPING = [("record_key", "record_key", "string"), ("url", "url", "string"),
                ("description", TEXT_COLUMN, "string"),
                ("published_at", "published_date", "string")]
POSTS_MAPPING = [("record_key", "record_key", "string"), ("url", "url", "string"),
                 ("title", TEXT_COLUMN, "string"), ("time", "published_date", "string")]


def clean_news(articles: DataFrame) -> DataFrame:
    """Decoded news articles in the common columns (text = the description)."""
    return apply_mapping(articles, NEWS_MAPPING)


def clean_posts(records: DataFrame) -> DataFrame:
    """Post CSV records in the common columns (text = the post title)."""
    return apply_mapping(records, POSTS_MAPPING)


def combined_rows(topic_df: DataFrame) -> DataFrame:
    """Lazy plan of the combined table straight from topic messages (no writes)."""
    news = clean_news(messages.news_articles(topic_df))
    docs = messages.split_post_documents(
        messages.distinct_messages(topic_df, messages.POSTS_TOPIC))
    posts = clean_posts(messages.post_records(docs))
    return dates.format_dates(news.unionByName(posts), "published_date")


def require_text_column(df: DataFrame, column: str = TEXT_COLUMN) -> None:
    """Fail before any work when the text column is missing."""
    if column not in df.columns:
        raise ValueError(f"input has no '{column}' column; columns are {df.columns}")


def score_rows(combined: DataFrame, logits: F.Column | None = None) -> DataFrame:
    """Combined rows with ``Sentiments`` placed right after the text column."""
    require_text_column(combined)
    return scoring.with_sentiment(combined, TEXT_COLUMN, LABEL_COLUMN, logits)


def scored_rows(topic_df: DataFrame) -> DataFrame:
    """Lazy plan of the scored table straight from topic messages (no writes)."""
    return score_rows(combined_rows(topic_df)).select(*SCORED_COLUMNS)


OUTPUT_MODES = ("labels", "probabilities")
INPUT_CONTENT_TYPES = ("text/plain", "text/csv")


def read_scoring_input(spark: SparkSession, path: str, content_type: str = "text/plain"
                       ) -> DataFrame:
    """The CSV table at ``path`` as scoring input; it must hold the text column.

    ``text/plain`` means the request names the CSV path, ``text/csv`` that the
    path holds CSV documents; any other content type is an error.
    """
    if content_type not in INPUT_CONTENT_TYPES:
        raise ValueError(f"unsupported content type {content_type!r}")
    table = (spark.read.options(**sinks.CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
             .option("inferSchema", "false").csv(path))
    require_text_column(table)
    return table


def score_texts(df: DataFrame, output_mode: str = "labels",
                logits: F.Column | None = None) -> DataFrame:
    """Score a text table: ``labels`` inserts ``Sentiments`` after the text
    column; ``probabilities`` returns Negative, Neutral and Positive columns.
    Any other output mode is an error."""
    require_text_column(df)
    if output_mode == "labels":
        return score_rows(df, logits)
    if output_mode == "probabilities":
        scores = scoring.standin_logits(TEXT_COLUMN) if logits is None else logits
        return scoring.with_probabilities(df, scores).select("Negative", "Neutral", "Positive")
    raise ValueError(f"unsupported output mode {output_mode!r}; use one of {OUTPUT_MODES}")


# --- jobs with sinks ---------------------------------------------------------------

def _publish_clean(decoded: DataFrame, clean: Callable[[DataFrame], DataFrame], feed: str,
                   clean_root: str, rejects_root: str) -> None:
    """Decode once to a stage, then replace one feed's clean rows and its rejects."""
    spark = decoded.sparkSession
    stage = f"{run_dir(spark, 'decoded')}/{feed}"
    stored = write_stage(decoded, stage)
    sinks.replace_parquet(clean(stored), f"{clean_root}/feed={feed}")
    sinks.replace_parquet(stored.where(F.col("reason").isNotNull())
                          .select("topic", "partition", "offset", "reason"),
                          f"{rejects_root}/feed={feed}")
    drop_stage(spark, stage)


def news_clean_job(topic_df: DataFrame, clean_root: str, rejects_root: str) -> None:
    """Replace the news feed's table below the clean root; quarantine rejects."""
    decoded = messages.decode_news(messages.distinct_messages(topic_df, messages.NEWS_TOPIC))
    _publish_clean(decoded, lambda d: clean_news(d.where(F.col("reason").isNull())), NEWS_FEED,
                   clean_root, rejects_root)


def post_clean_job(topic_df: DataFrame, clean_root: str, rejects_root: str) -> None:
    """Replace the posts feed's table below the clean root; quarantine rejects."""
    docs = messages.split_post_documents(
        messages.distinct_messages(topic_df, messages.POSTS_TOPIC)).drop("value")
    _publish_clean(docs, lambda d: clean_posts(messages.post_records(d)), POSTS_FEED,
                   clean_root, rejects_root)


def read_clean(spark: SparkSession, clean_root: str) -> DataFrame:
    """Both feeds' current cleaned rows below the clean root (UNION ALL)."""
    news, posts = (versions.read_current(spark, f"{clean_root}/feed={feed}", COMMON)
                   for feed in (NEWS_FEED, POSTS_FEED))
    return news.unionByName(posts).select(*COMMON_KEYED_COLUMNS)


def combine_feeds_job(spark: SparkSession, clean_root: str, out_dir: str) -> bool:
    """Combine the feeds into ``out_dir``/table (Parquet) and ``out_dir``/csv.

    Returns False, writing nothing, when the cleaned feeds hold no rows, so the
    previous combined output stays.
    """
    clean = read_clean(spark, clean_root)
    if clean.isEmpty():
        return False
    combined = sinks.replace_parquet(dates.format_dates(clean, "published_date"),
                                     f"{out_dir}/table")
    sinks.write_csv(combined.select(*COMMON_COLUMNS), f"{out_dir}/csv")
    return True


def publish_scored(spark: SparkSession, combined: DataFrame, out_dir: str,
                   predictions: DataFrame | None = None) -> DataFrame:
    """Score ``combined``, check one prediction per input row, then publish.

    Without ``predictions`` the stand-in scorer labels each row inline.  With
    ``predictions`` (record_key, logits) made elsewhere, they are attached by
    record key, never by position, and every input row must have exactly one
    of them; otherwise nothing is written and the job fails.  The scored rows
    are written as a new version while an observation counts them in the same
    pass; it is published, and the CSV export replaced, only when that count
    equals the input count.
    """
    require_text_column(combined)
    n_input = combined.count()
    if predictions is None:
        scored = score_rows(combined)
    else:
        per_key = predictions.groupBy("record_key").agg(F.count(F.lit(1)).alias("_n"))
        bad = (combined.select("record_key").join(per_key, "record_key", "left")
               .where(F.coalesce(F.col("_n"), F.lit(0)) != 1).count())
        if bad:
            raise RuntimeError(f"{bad} of {n_input} input rows lack exactly one prediction; "
                               "nothing published")
        attached = combined.join(predictions.select("record_key", "logits"), "record_key", "left")
        scored = score_rows(attached, F.col("logits")).drop("logits")
    scored = scored.select(*SCORED_COLUMNS)
    seen = Observation("scored")
    observed = scored.observe(seen, F.count(F.lit(1)).alias("rows"))
    folder = versions.new_version(spark, f"{out_dir}/table")
    observed.write.parquet(folder)
    n_scored = seen.get["rows"]
    if n_scored != n_input:
        raise RuntimeError(f"{n_scored} predictions for {n_input} input rows; nothing published")
    versions.publish(spark, folder)
    table = spark.read.parquet(folder)
    sinks.write_csv(table.select("url", TEXT_COLUMN, LABEL_COLUMN, "published_date"),
                    f"{out_dir}/csv")
    return table


def dashboard_refresh_job(spark: SparkSession, scored: DataFrame, serving_root: str) -> str:
    """Replace the serving table and its roll-ups under one fresh refresh id."""
    refresh_id = f"Ingestion-{uuid.uuid4()}"
    serving = scored.withColumn("refresh_id", F.lit(refresh_id))
    table = sinks.replace_parquet(serving, f"{serving_root}/serving")
    sinks.replace_parquet(reports.sentiment_distribution(table), f"{serving_root}/distribution")
    sinks.replace_parquet(reports.sentiment_daily_trend(table), f"{serving_root}/daily_trend")
    return refresh_id


# --- entry points (spark, root) ----------------------------------------------------

# Jobs publish below ``out_dir``, by default the lasting folder of their input.

def run_news_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace the cleaned news feed and return its rows."""
    base = out_dir or output_dir(spark, root)
    news_clean_job(read_table(spark, root, "topic_messages"), f"{base}/clean", f"{base}/rejects")
    return versions.read_current(spark, f"{base}/clean/feed={NEWS_FEED}", COMMON)


def run_post_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace the cleaned posts feed and return its rows."""
    base = out_dir or output_dir(spark, root)
    post_clean_job(read_table(spark, root, "topic_messages"), f"{base}/clean", f"{base}/rejects")
    return versions.read_current(spark, f"{base}/clean/feed={POSTS_FEED}", COMMON)


def combine_cleaned(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Combine the feeds as last cleaned; return the combined table."""
    base = out_dir or output_dir(spark, root)
    combine_feeds_job(spark, f"{base}/clean", f"{base}/combined")
    return versions.read_current(spark, f"{base}/combined/table", COMMON)


def score_combined(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score and publish the combined table as last written; return the scored table.

    Nothing is published before the feeds were first combined.
    """
    base = out_dir or output_dir(spark, root)
    if versions.current(spark, f"{base}/combined/table") is None:
        return empty_table(spark, SCORED)
    combined = versions.read_current(spark, f"{base}/combined/table", COMMON)
    return publish_scored(spark, combined, f"{base}/scored")


def run_combine_feeds_clean(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Clean both feeds, combine them and return the combined table."""
    run_news_clean(spark, root, out_dir)
    run_post_clean(spark, root, out_dir)
    return combine_cleaned(spark, root, out_dir)


def run_score_and_publish(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """Clean, combine, score and publish; return the published scored table."""
    run_combine_feeds_clean(spark, root, out_dir)
    return score_combined(spark, root, out_dir)


def run_dashboard_refresh(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """The full batch path up to a dashboard refresh; returns the serving table."""
    scored = run_score_and_publish(spark, root, out_dir)
    base = f"{out_dir or output_dir(spark, root)}/dashboard"
    dashboard_refresh_job(spark, scored, base)
    return spark.read.parquet(versions.current(spark, f"{base}/serving"))


def run_sentiment_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows per publication day and label (the dashboard's flagship trend)."""
    prepare(spark)
    return reports.sentiment_daily_trend(scored_rows(read_table(spark, root, "topic_messages")))


def run_sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return reports.sentiment_distribution(scored_rows(read_table(spark, root, "topic_messages")))


def run_sentiment_daily_by_feed(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return reports.sentiment_daily_by_feed(scored_rows(read_table(spark, root, "topic_messages")))


def run_feed_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return reports.feed_volume_daily(combined_rows(read_table(spark, root, "topic_messages")))


def run_sentiment_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows per ISO publication week and label."""
    prepare(spark)
    return reports.sentiment_weekly_trend(scored_rows(read_table(spark, root, "topic_messages")))


def run_sentiment_shift_alerts(spark: SparkSession, root: str, window: int = 28,
                               threshold: float = 3.0) -> DataFrame:
    """Days on which unusually many scored rows are negative."""
    prepare(spark)
    return reports.sentiment_shift_alerts(scored_rows(read_table(spark, root, "topic_messages")), window, threshold)
