"""Operators over fetched post listings.

A post (``id``) recurs in many fetches.  Its current values come from the
winning snapshot: greatest ``fetched_at``, then greatest ``listing_id``, then
smallest ``rank``.  The winner is found with one grouped ``max`` over a struct
whose leading fields are that ordering, so partial aggregation runs before the
shuffle and a post fetched very often never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions import dates, scoring, text
from moodlake.schemas import POST_SNAPSHOT_COLUMNS

# Values a post takes from its winning snapshot.
WINNER_FIELDS = ("subreddit", "subreddit_id", "title", "author", "score",
                 "upvote_ratio", "num_comments", "created_utc", "url", "permalink")
STATE_COLUMNS = ("id", "subreddit", "subreddit_id", "title", "author", "score",
                 "upvote_ratio", "num_comments", "created_utc", "url",
                 "first_seen", "last_seen", "fetches")


def _winner_struct() -> F.Column:
    return F.struct(F.col("fetched_at").alias("_fetched_at"),
                    F.col("listing_id").alias("_listing_id"),
                    (-F.col("rank")).alias("_neg_rank"),
                    *[F.col(c) for c in WINNER_FIELDS])


def latest_snapshots(listings: DataFrame) -> DataFrame:
    """One row per post id with its winning snapshot's values and fetch span."""
    agg = listings.groupBy("id").agg(
        F.max(_winner_struct()).alias("_w"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("listing_id").alias("fetches"))
    return agg.select("id", *[F.col(f"_w.{c}").alias(c) for c in WINNER_FIELDS],
                      "first_seen", "last_seen", "fetches")


def post_current_state(listings: DataFrame) -> DataFrame:
    """Current row per post in the state-table column order."""
    return latest_snapshots(listings).select(*STATE_COLUMNS)


# --- incremental upsert -----------------------------------------------------

class PostState:
    """State of the post current-state table.

    ``winners`` holds one row per post id (winner struct, first and last
    fetch time), merged with max and min; ``fetch_pairs`` holds the distinct
    (id, listing_id) pairs, merged by set union.  Both merges are
    order-independent and idempotent, and no post's fetches are ever gathered
    into one value, so a post fetched very often stays spread over tasks.
    """

    def __init__(self, winners: DataFrame, fetch_pairs: DataFrame):
        self.winners = winners
        self.fetch_pairs = fetch_pairs

    def write(self, path: str) -> None:
        self.winners.write.mode("overwrite").parquet(f"{path}/winners")
        self.fetch_pairs.write.mode("overwrite").parquet(f"{path}/fetch_pairs")

    @classmethod
    def read(cls, spark, path: str) -> "PostState":
        return cls(spark.read.parquet(f"{path}/winners"), spark.read.parquet(f"{path}/fetch_pairs"))

    def checkpoint(self) -> "PostState":
        return PostState(self.winners.checkpoint(), self.fetch_pairs.checkpoint())


def post_state_batch(listings: DataFrame) -> PostState:
    """Mergeable state of a batch of listings."""
    winners = listings.groupBy("id").agg(
        F.max(_winner_struct()).alias("winner"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))
    return PostState(winners, listings.select("id", "listing_id").distinct())


def merge_post_state(state: PostState | None, listings: DataFrame) -> PostState:
    """Upsert a batch of listings into the post state keyed by id.

    Merging batches in any order, or the same batch twice, gives the same state.
    """
    batch = post_state_batch(listings)
    if state is None:
        return batch
    winners = state.winners.unionByName(batch.winners).groupBy("id").agg(
        F.max("winner").alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    pairs = state.fetch_pairs.unionByName(batch.fetch_pairs).distinct()
    return PostState(winners, pairs)


def post_state_view(state: PostState) -> DataFrame:
    """The readable current-state table of a merged post state."""
    fetches = state.fetch_pairs.groupBy("id").agg(F.count(F.lit(1)).alias("fetches"))
    return state.winners.join(fetches, "id").select(
        "id", *[F.col(f"winner.{c}").alias(c) for c in STATE_COLUMNS[1:10]],
        "first_seen", "last_seen", "fetches")


# --- selections and rankings ------------------------------------------------

def community_filter(listings: DataFrame, community: str = "shotwatch") -> DataFrame:
    """Fetched rows of one community, compared ignoring case; repeats kept."""
    return listings.where(F.lower(F.col("subreddit")) == F.lower(F.lit(community)))


def top_posts(listings: DataFrame, k: int = 300) -> DataFrame:
    """Each community's top k posts of all time by score, then id.

    ``row_number() <= k`` lets Spark limit each group before the shuffle, so a
    community holding most rows sends only its top k per task.
    """
    posts = latest_snapshots(listings)
    w = Window.partitionBy("subreddit").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = posts.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
            .select("subreddit", F.col("rank").cast("int"), "id", "title", "author", "score"))


def post_score_trajectory(listings: DataFrame, bucket: str = "day") -> DataFrame:
    """Score change of each post from one fetch to the next.

    The previous snapshot is found within (post, ``bucket`` of the fetch time)
    groups, so a post fetched very often is ordered by many tasks; the first
    snapshot of a bucket takes the last snapshot of the post's preceding
    non-empty bucket, read from a small per-(post, bucket) aggregate.
    """
    # min_by over fixed-width values keeps the snapshot step a hash aggregation.
    snaps = (listings.groupBy("id", "listing_id")
             .agg(F.min_by("fetched_at", "rank").alias("fetched_at"),
                  F.min_by("score", "rank").alias("score"))
             .withColumn("_bucket", F.date_trunc(bucket, "fetched_at")))
    w = Window.partitionBy("id", "_bucket").orderBy("fetched_at", "listing_id")
    local = snaps.select("id", "listing_id", "fetched_at", "score", "_bucket",
                         F.lag("score").over(w).alias("_prev_score"),
                         F.lag("fetched_at").over(w).alias("_prev_at"),
                         (F.row_number().over(w) == 1).alias("_first"))
    last = (snaps.groupBy("id", "_bucket")
            .agg(F.max(F.struct("fetched_at", "listing_id", "score")).alias("_last")))
    carry = last.select("id", "_bucket", F.lag("_last").over(
        Window.partitionBy("id").orderBy("_bucket")).alias("_carry"))
    joined = local.join(carry, ["id", "_bucket"], "left")
    prev_score = F.when(F.col("_first"), F.col("_carry.score")).otherwise(F.col("_prev_score"))
    prev_at = F.when(F.col("_first"), F.col("_carry.fetched_at")).otherwise(F.col("_prev_at"))
    return joined.select(
        "id", "listing_id", "fetched_at", "score",
        prev_score.alias("prev_score"),
        (F.col("score") - prev_score).alias("score_delta"),
        dates.hours_between(F.col("fetched_at"), prev_at).alias("hours_since_prev"))


def author_activity(listings: DataFrame) -> DataFrame:
    """Per author (NULL written 'None'): posts, communities, total latest score."""
    posts = latest_snapshots(listings).withColumn(
        "author", F.coalesce(F.col("author"), F.lit("None")))
    return posts.groupBy("author").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("subreddit_id").alias("communities"),
        F.sum("score").alias("total_score"),
        dates.epoch_to_instant(F.min("created_utc")).alias("first_post"))


def community_activity(communities: DataFrame, listings: DataFrame) -> DataFrame:
    """Every community with its posts, authors, mean upvote ratio and best score."""
    stats = latest_snapshots(listings).groupBy("subreddit_id").agg(
        F.countDistinct("id").alias("posts"),
        F.countDistinct("author").alias("authors"),
        F.avg("upvote_ratio").alias("avg_upvote_ratio"),
        F.max("score").alias("top_score"))
    joined = communities.select("subreddit_id", "name", "subscribers").join(
        stats, "subreddit_id", "left")
    return joined.select(
        "subreddit_id", "name", "subscribers",
        F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        F.coalesce(F.col("authors"), F.lit(0)).cast("long").alias("authors"),
        "avg_upvote_ratio", "top_score")


def community_linked_hosts(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts each community's posts link to most."""
    posts = latest_snapshots(listings).withColumn("host", text.url_host("url"))
    counts = (posts.where(F.col("host").isNotNull())
              .groupBy("subreddit_id", "host").agg(F.countDistinct("id").alias("posts")))
    w = Window.partitionBy("subreddit_id").orderBy(F.col("posts").desc(), F.col("host").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
            .select("subreddit_id", F.col("rank").cast("int"), "host", "posts"))


def community_daily_sentiment(listings: DataFrame, communities: DataFrame) -> DataFrame:
    """Posts per community, creation day and stand-in label of the title."""
    posts = scoring.with_label(
        latest_snapshots(listings).select(
            "id", "subreddit_id", "title",
            dates.day_text(dates.epoch_to_instant("created_utc")).alias("day")),
        scoring.standin_logits("title"), "Sentiments")
    counts = posts.groupBy("subreddit_id", "day", "Sentiments").agg(
        F.countDistinct("id").alias("posts"))
    names = communities.select("subreddit_id", "name")
    return counts.join(names, "subreddit_id", "left").select(
        "subreddit_id", "name", "day", "Sentiments", "posts")


def community_sentiment_share(listings: DataFrame, communities: DataFrame) -> DataFrame:
    """Each community's posts per stand-in title label and the label's share of
    the community's labelled and unlabelled posts together."""
    daily = community_daily_sentiment(listings, communities)
    counts = daily.groupBy("subreddit_id", "name", "Sentiments").agg(F.sum("posts").alias("posts"))
    # One row per label of a community (at most four), so the window is bounded.
    total = F.sum("posts").over(Window.partitionBy("subreddit_id"))
    return counts.select("subreddit_id", "name", "Sentiments", "posts",
                         (F.col("posts") / total).alias("share"))


def approx_distinct_authors(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact posts and HyperLogLog++ distinct authors per community."""
    return latest_snapshots(listings).groupBy("subreddit_id").agg(
        F.countDistinct("id").alias("posts"),
        F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors"))


def approx_score_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post scores per community.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / accuracy.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    agg = latest_snapshots(listings).groupBy("subreddit_id").agg(
        F.countDistinct("id").alias("posts"), q.alias("_q"))
    return agg.select("subreddit_id", "posts",
                      *[F.get("_q", i).cast("long").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def validate_run_dates(listings: DataFrame) -> DataFrame:
    """Rows per distinct run_date value and whether it is a strict yyyyMMdd date."""
    return (listings.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("run_date", dates.valid_run_date("run_date").alias("valid"), "rows"))


# --- snapshots and their CSV documents -------------------------------------

def post_listing_snapshot(listings: DataFrame, community: str | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """Ten-column post snapshot rows and the rows rejected for their run date.

    Returns ``(snapshot, rejects)``; repeated rows are kept.
    """
    if community is not None:
        listings = community_filter(listings, community)
    valid = dates.valid_run_date("run_date")
    snapshot = listings.where(valid).select(
        "run_date", "id", "title",
        F.coalesce(F.col("author"), F.lit("None")).alias("author"),
        "score", "upvote_ratio",
        F.col("num_comments").alias("number_of_comments"),
        dates.epoch_to_text("created_utc").alias("time"),
        "permalink", "url", "subreddit_id")
    rejects = listings.where(~valid).withColumn("reason", F.lit("invalid_run_date"))
    return snapshot, rejects


def post_csv_documents(snapshot: DataFrame, max_rows: int = 300,
                       bucket_chunks: int = 1000) -> DataFrame:
    """Cut each run date's snapshot rows into CSV documents of at most ``max_rows``.

    A run date's rows are spread by a content hash over just enough buckets
    that each holds about ``bucket_chunks`` documents, so a run date holding
    most rows is numbered by many tasks while small dates stay in one bucket.
    Rows are numbered within a bucket and cut there; a bucket's chunks are then
    numbered after those of the run date's earlier buckets, from a running sum
    over the per-bucket piece counts (one row per bucket), so chunks run 1..
    per run date.  Each document is the header line plus one line per row,
    every line ending in LF.
    """
    from moodlake.functions.csvdoc import csv_line
    from moodlake.schemas import POST_HEADER

    cols = [F.col(c) for c in POST_SNAPSHOT_COLUMNS]
    per_date = snapshot.groupBy("run_date").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(max_rows * bucket_chunks)).alias("_buckets"))
    lines = snapshot.join(per_date, "run_date").select(
        "run_date",
        F.pmod(F.xxhash64(*cols), F.col("_buckets")).alias("_salt"),
        csv_line(*cols).alias("_line"))
    w = Window.partitionBy("run_date", "_salt").orderBy("_line")
    pieces = lines.withColumn(
        "_piece", F.floor((F.row_number().over(w) - 1) / F.lit(max_rows)))
    per_salt = pieces.groupBy("run_date", "_salt").agg((F.max("_piece") + 1).alias("_n"))
    before = Window.partitionBy("run_date").orderBy("_salt").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_salt.select("run_date", "_salt",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    docs = (pieces.join(offsets, ["run_date", "_salt"])
            .withColumn("chunk", (F.col("_off") + F.col("_piece") + 1).cast("int"))
            .groupBy("run_date", "chunk")
            .agg(F.count(F.lit(1)).cast("int").alias("n_rows"),
                 F.collect_list("_line").alias("_lines")))
    body = F.concat(F.lit(POST_HEADER + "\n"),
                    F.array_join("_lines", "\n"), F.lit("\n"))
    return docs.select("run_date", "chunk", "n_rows", body.alias("body"))
