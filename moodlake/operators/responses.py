"""Operators over landed responses of the article search service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions import codec, dates

UNKNOWN_ERROR = "Unknown error"


def accepted() -> Column:
    """A response is accepted when its status is 200 and it carries an article list."""
    return F.coalesce((F.col("status_code") == 200) & F.col("articles").isNotNull(), F.lit(False))


def failure_reason() -> Column:
    """NULL for accepted responses, else the message or 'Unknown error'."""
    return F.when(~accepted(), F.coalesce(F.col("message"), F.lit(UNKNOWN_ERROR)))


def article_elements(responses: DataFrame) -> DataFrame:
    """One row per article of accepted responses, ``position`` counting from 1."""
    return (responses.where(accepted())
            .select("response_id", "requested_at", "query",
                    F.posexplode("articles").alias("_pos", "a"))
            .withColumn("position", (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))


def news_response_ingest(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Article rows of accepted responses and the rejected responses with a reason.

    Returns ``(articles, rejects)``; repeated articles are all kept.
    """
    rows = article_elements(responses).select(
        "response_id", "position",
        F.col("a.title").alias("title"), F.col("a.description").alias("description"),
        F.col("a.url").alias("url"), F.col("a.publishedAt").alias("published_at"))
    rejects = responses.where(~accepted()).select("response_id", failure_reason().alias("reason"))
    return rows, rejects


def to_news_messages(rows: DataFrame, topic: str = "news_topic") -> DataFrame:
    """Topic messages (topic, key, value) of article rows: one UTF-8 JSON object
    of exactly the four article fields per row, NULL fields kept as null."""
    cols = [F.col(c) for c in ("title", "description", "url")] + [
        F.col("published_at").alias("publishedAt")]
    return rows.select(F.lit(topic).alias("topic"),
                       F.lit(None).cast("binary").alias("key"),
                       codec.json_body(*cols).alias("value"))


def response_failure_summary(responses: DataFrame) -> DataFrame:
    """Responses per (status_code, reason), with accepted and empty article counts."""
    acc = accepted()
    return (responses.select("status_code", failure_reason().alias("reason"),
                             F.when(acc, F.size("articles")).alias("_n"))
            .groupBy("status_code", "reason").agg(
                F.count(F.lit(1)).alias("responses"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("articles"),
                F.count(F.when(F.col("_n") == 0, True)).alias("empty")))


def search_query_yield(responses: DataFrame) -> DataFrame:
    """Per query: responses, failures, articles, distinct urls and urls it found first."""
    per_query = responses.groupBy("query").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~accepted(), True)).alias("failed"),
        F.coalesce(F.sum(F.when(accepted(), F.size("articles"))), F.lit(0)).cast("long")
        .alias("articles"))
    elems = (article_elements(responses)
             .select("query", "response_id", "requested_at", F.col("a.url").alias("url"))
             .where(F.col("url").isNotNull()))
    distinct_urls = elems.groupBy("query").agg(F.countDistinct("url").alias("distinct_urls"))
    first = (elems.groupBy("url")
             .agg(F.min(F.struct("requested_at", "response_id", "query")).alias("_f"))
             .groupBy(F.col("_f.query").alias("query"))
             .agg(F.count(F.lit(1)).alias("new_urls")))
    out = per_query.join(distinct_urls, "query", "left").join(first, "query", "left")
    return out.select("query", "responses", "failed", "articles",
                      F.coalesce("distinct_urls", F.lit(0)).cast("long").alias("distinct_urls"),
                      F.coalesce("new_urls", F.lit(0)).cast("long").alias("new_urls"))


# --- article catalog upsert -------------------------------------------------------

CATALOG_FIELDS = ("title", "description", "author", "source_name", "published_at")


class ArticleCatalog:
    """State of the article catalog: ``winners`` (one row per url: winning
    element, first and last sighting) merged with max and min, and the
    distinct (url, response_id) pairs merged by set union."""

    def __init__(self, winners: DataFrame, carriers: DataFrame):
        self.winners = winners
        self.carriers = carriers

    def write(self, path: str) -> None:
        self.winners.write.mode("overwrite").parquet(f"{path}/winners")
        self.carriers.write.mode("overwrite").parquet(f"{path}/carriers")

    @classmethod
    def read(cls, spark, path: str) -> "ArticleCatalog":
        return cls(spark.read.parquet(f"{path}/winners"), spark.read.parquet(f"{path}/carriers"))

    def checkpoint(self) -> "ArticleCatalog":
        return ArticleCatalog(self.winners.checkpoint(), self.carriers.checkpoint())


def article_catalog_batch(responses: DataFrame) -> ArticleCatalog:
    """Mergeable catalog state of a batch of responses."""
    elems = article_elements(responses).where(F.col("a.url").isNotNull())
    winner = F.struct(
        F.col("requested_at").alias("_at"), F.col("response_id").alias("_rid"),
        (-F.col("position")).alias("_neg_pos"),
        F.col("a.title").alias("title"), F.col("a.description").alias("description"),
        F.col("a.author").alias("author"), F.col("a.source.name").alias("source_name"),
        F.col("a.publishedAt").alias("published_at"))
    winners = elems.groupBy(F.col("a.url").alias("url")).agg(
        F.max(winner).alias("winner"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"))
    carriers = elems.select(F.col("a.url").alias("url"), "response_id").distinct()
    return ArticleCatalog(winners, carriers)


def merge_article_catalog(catalog: ArticleCatalog | None, responses: DataFrame) -> ArticleCatalog:
    """Upsert a batch of responses into the catalog keyed by url.

    The later response (requested_at, then response_id, then list position)
    wins; sightings merge with min and max and carriers by set union, so
    applying a batch again leaves the catalog unchanged.
    """
    batch = article_catalog_batch(responses)
    if catalog is None:
        return batch
    winners = catalog.winners.unionByName(batch.winners).groupBy("url").agg(
        F.max("winner").alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    return ArticleCatalog(winners, catalog.carriers.unionByName(batch.carriers).distinct())


def article_catalog_view(catalog: ArticleCatalog) -> DataFrame:
    counts = catalog.carriers.groupBy("url").agg(F.count(F.lit(1)).alias("responses"))
    return catalog.winners.join(counts, "url").select(
        "url", *[F.col(f"winner.{c}").alias(c) for c in CATALOG_FIELDS],
        "first_seen", "last_seen", "responses")


# --- poll coverage ----------------------------------------------------------------

def _merge_intervals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or touching [start, end) intervals within ``keys``."""
    w = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1)
                            .otherwise(0))
    grouped = flagged.withColumn(
        "_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_grp").agg(F.min("start").alias("start"),
                                              F.max("end").alias("end")).drop("_grp")


def poll_coverage_gaps(responses: DataFrame, bucket: str = "day") -> DataFrame:
    """Time between the merged successful poll windows of each query.

    Windows are merged first within (query, ``bucket`` of the start), which
    splits a query holding most responses over many tasks, and the merged
    windows (one per covered stretch) are merged again per query.
    """
    windows = (responses.where(accepted())
               .select("query", dates.parse_local("window_from").alias("start"),
                       dates.parse_local("window_to").alias("end"))
               .where(F.col("start").isNotNull() & F.col("end").isNotNull()
                      & (F.col("end") > F.col("start")))
               .withColumn("_bucket", F.date_trunc(bucket, "start")))
    local = _merge_intervals(windows, ["query", "_bucket"]).drop("_bucket")
    merged = _merge_intervals(local, ["query"])
    w = Window.partitionBy("query").orderBy("start")
    gaps = merged.select("query", F.col("end").alias("gap_start"),
                         F.lead("start").over(w).alias("gap_end"))
    return (gaps.where(F.col("gap_end").isNotNull())
            .withColumn("gap_hours", dates.hours_between("gap_end", "gap_start")))
