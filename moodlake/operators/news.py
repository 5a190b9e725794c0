"""Operators over decoded news articles (one row per news record_key).

``articles`` is the output of ``moodlake.operators.messages.news_articles``:
record_key, partition, offset, arrival, title, description, url,
published_at and published_ts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions import dates, text
from moodlake.operators import predictions

# Phrases are found by how they start: by their first 8, 4, 2 or 1 UTF-16 units,
# the longest that fits.  Texts are first tested against a table of this many slots.
START_UNITS = (8, 4, 2, 1)
START_SLOTS = 1 << 14


# --- phrase matching ----------------------------------------------------------

def usable_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases that can match: not empty or white space only, lower-cased."""
    return (phrases.where(~text.is_blank("phrase"))
            .select("phrase_id", "topic", "active", F.lower("phrase").alias("phrase_lc")))


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(START_SLOTS)).cast("int")


def _known_starts(units: Column, size: int, slots: set[int]) -> Column:
    """Hashes of the ``size``-byte strings in ``units`` whose slot some phrase start has."""
    flags = F.lit(bytearray(i in slots for i in range(START_SLOTS)))
    positions = F.sequence(F.lit(1), F.greatest(F.octet_length(units) - size + 1, F.lit(1)), F.lit(2))
    keys = F.transform(positions, lambda i: F.xxhash64(F.substring(units, i, F.lit(size))))
    return F.filter(keys, lambda k: F.substring(flags, _slot(k) + 1, F.lit(1)) == F.lit(bytearray([1])))


def phrase_matches(articles: DataFrame, phrases: DataFrame, keep: list[str] | None = None
                   ) -> DataFrame:
    """(record_key, phrase_id, topic, *keep) for every article whose Unicode
    lower-cased title or description contains the lower-cased phrase; ``keep``
    names article columns carried along, so callers need no join back.

    A text can only hold a phrase whose start it holds.  Texts keep the few
    strings that may start a phrase, meet the phrases in an equi-join on them,
    and each candidate is then verified.  The slot table sent to every task has
    a fixed size, whatever the number of phrases.
    """
    keep = list(keep or [])
    units = F.encode("phrase_lc", "UTF-16BE")
    size = F.coalesce(*[F.when(F.octet_length(units) >= 2 * n, F.lit(2 * n)) for n in START_UNITS])
    starts = usable_phrases(phrases).select(
        "phrase_id", "topic", "phrase_lc", size.alias("_size"),
        F.xxhash64(F.substring(units, F.lit(1), size)).alias("_start"))
    slots: dict[int, set[int]] = {2: set()}
    for r in starts.select("_size", _slot(F.col("_start")).alias("slot")).distinct().collect():
        slots.setdefault(r["_size"], set()).add(r["slot"])
    texts = articles.select("record_key", *keep,
                            F.coalesce(F.lower("title"), F.lit("")).alias("_t"),
                            F.coalesce(F.lower("description"), F.lit("")).alias("_d"))
    both = F.encode(F.concat("_t", F.lit("\n"), "_d"), "UTF-16BE")
    found = F.array_distinct(F.concat(*[_known_starts(F.col("_units"), n, s)
                                        for n, s in sorted(slots.items())]))
    candidates = texts.withColumn("_units", both).withColumn("_start", F.explode(found))
    return (candidates.drop("_units").join(starts, "_start")
            .where((F.instr(F.col("_t"), F.col("phrase_lc")) > 0)
                   | (F.instr(F.col("_d"), F.col("phrase_lc")) > 0))
            .select("record_key", "phrase_id", "topic", *keep))


def phrase_filter(articles: DataFrame, phrases: DataFrame, topic: str = "vaccines") -> DataFrame:
    """Articles matching any active phrase of a topic, with the matching phrase ids."""
    chosen = phrases.where((F.col("topic") == topic) & F.col("active"))
    matches = phrase_matches(articles, chosen, keep=["title", "description"])
    # Grouped over matching rows only, at most one per phrase of an article.
    return matches.groupBy("record_key").agg(
        F.first("title").alias("title"), F.first("description").alias("description"),
        F.array_sort(F.collect_set("phrase_id")).alias("matched_phrases"))


def phrase_match_counts(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct matching messages per phrase (every phrase, active or not)."""
    counts = (phrase_matches(articles, phrases)
              .groupBy("phrase_id").agg(F.countDistinct("record_key").alias("messages")))
    return (phrases.select("phrase_id", "topic", "phrase", "active")
            .join(counts, "phrase_id", "left")
            .select("phrase_id", "topic", "phrase", "active",
                    F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")))


def phrase_topic_daily_sentiment(articles: DataFrame, phrases: DataFrame,
                                 model_outputs: DataFrame,
                                 model_version: str = predictions.DEFAULT_VERSION) -> DataFrame:
    """Daily label counts of the messages each topic's active phrases select."""
    active = phrases.where(F.col("active"))
    per_topic = (phrase_matches(articles, active, keep=["published_ts"])
                 .select("record_key", "topic", "published_ts").distinct())
    labels = predictions.labels_of_version(model_outputs, model_version)
    rows = (per_topic.join(labels, "record_key", "left")
            .withColumn("day", dates.day_text("published_ts")))
    return rows.groupBy("topic", "day", "Sentiments").agg(
        F.countDistinct("record_key").alias("messages"))


def phrase_daily_volume(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """Messages per topic and publication day; each counts once for every topic it matches."""
    matches = phrase_matches(articles, phrases.where("active"), keep=["published_ts"])
    return (matches.select("record_key", "topic", dates.day_text("published_ts").alias("day")).distinct()
            .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages")))


def emerging_phrases(articles: DataFrame, phrases: DataFrame, k: int = 20) -> DataFrame:
    """Each week's ``k`` two-word phrases whose use grew most since the week before.

    ``growth`` is (messages + 1) / (prev_messages + 1), over messages that hold the phrase
    in their title or description.  Active watch phrases are left out.  A phrase's count
    is sent to its own week and, as the earlier one, to the next, so that one aggregation
    compares both without a self-join.
    """
    week = F.date_trunc("week", "published_ts").cast("date")
    pairs = F.array_distinct(F.concat(text.word_pairs("title"), text.word_pairs("description")))
    counts = (articles.where(F.col("published_ts").isNotNull())
              .select(week.alias("week"), F.explode(pairs).alias("phrase"))
              .groupBy("week", "phrase").agg(F.count(F.lit(1)).alias("n")))
    nothing = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("week"), F.col("n").alias("messages"), nothing.alias("prev_messages")),
                    F.struct(F.date_add("week", 7).alias("week"), nothing.alias("messages"),
                             F.col("n").alias("prev_messages")))
    weekly = (counts.select("phrase", F.inline(sides)).groupBy("week", "phrase")
              .agg(F.sum("messages").alias("messages"), F.sum("prev_messages").alias("prev_messages"))
              .where("messages > 0"))
    watched = phrases.where("active").select(F.array_join(text.words("phrase"), " ").alias("phrase")).distinct()
    growth = (F.col("messages") + 1) / (F.col("prev_messages") + 1)
    best = Window.partitionBy("week").orderBy(F.desc("growth"), F.desc("messages"), "phrase")
    return (weekly.join(watched, "phrase", "left_anti").withColumn("growth", growth)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("week", "rank", "phrase", "messages", "prev_messages", "growth"))


# --- selections -----------------------------------------------------------------

def time_range_filter(articles: DataFrame, lo: str, hi: str) -> DataFrame:
    """Articles with lo <= published_ts < hi; consecutive ranges never overlap."""
    lo_ts, hi_ts = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    ts = F.col("published_ts")
    return articles.where((ts >= lo_ts) & (ts < hi_ts)).select("record_key", "url", "published_ts")


def latest_articles(articles: DataFrame, n: int = 100) -> DataFrame:
    """The newest n articles by publication time (one page, newest first)."""
    order = [F.col("published_ts").desc(), F.col("url").asc_nulls_last(), F.col("record_key").asc()]
    page = (articles.where(F.col("published_ts").isNotNull())
            .select("record_key", "url", "title", "published_ts")
            .orderBy(*order).limit(n))
    # The page holds at most n rows, so numbering it in one window is bounded.
    ranked = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "record_key", "url", "title", "published_ts")


def latest_published(articles: DataFrame) -> DataFrame:
    """The greatest publication instant, the cursor a poller advances to."""
    return articles.agg(F.max("published_ts").alias("latest"),
                        F.count("published_ts").alias("articles"))


# --- roll-ups ---------------------------------------------------------------------

def syndicated_urls(articles: DataFrame) -> DataFrame:
    """Urls carried by two or more distinct messages."""
    per_url = (articles.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.countDistinct("record_key").alias("messages"),
        F.countDistinct("title").alias("distinct_titles"),
        F.min("published_ts").alias("first_published")))
    return per_url.where(F.col("messages") >= 2)


def ingest_lag_daily(articles: DataFrame) -> DataFrame:
    """Per arrival day: messages, unparsed, late (over 24 h), future, longest lag."""
    lag = dates.hours_between("arrival", "published_ts")
    staged = articles.select(F.to_date("arrival").alias("day"), "published_ts", lag.alias("_lag"))
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("published_ts").isNull(), True)).alias("unparsed"),
        F.count(F.when(F.col("_lag") > 24, True)).alias("late"),
        F.count(F.when(F.col("_lag") < 0, True)).alias("future"),
        F.max("_lag").alias("max_lag_hours"))


def outlet_sentiment(articles: DataFrame, model_outputs: DataFrame,
                     model_version: str = predictions.DEFAULT_VERSION) -> DataFrame:
    """Label counts per outlet host (NULL host as its own row)."""
    labels = predictions.labels_of_version(model_outputs, model_version)
    rows = (articles.select("record_key", text.url_host("url").alias("host"))
            .join(labels, "record_key", "left"))
    lab = F.col("Sentiments")
    return rows.groupBy("host").agg(
        F.countDistinct("record_key").alias("messages"),
        F.count(F.when(lab == "Negative", True)).alias("negative"),
        F.count(F.when(lab == "Neutral", True)).alias("neutral"),
        F.count(F.when(lab == "Positive", True)).alias("positive"),
        F.count(F.when(lab.isNull(), True)).alias("unlabeled"))


def approx_top_hosts(articles: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter hosts: every host holding at least ``report_share`` of all
    messages with a host.

    Counts are exact (one hash aggregation with map-side combining, output one
    row per host), which meets any heavy-hitter error bound; the total comes
    from a scalar subquery instead of a join.  The default share lies between
    the 0.5% a host must exceed to be worth reporting and the 1% that must
    always be reported.
    """
    hosts = articles.select(text.url_host("url").alias("host")).where(F.col("host").isNotNull())
    counts = hosts.groupBy("host").agg(F.count(F.lit(1)).alias("approx_messages"))
    total = hosts.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_messages") >= total * F.lit(report_share))


def post_article_links(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """Pairs of posts and news messages pointing at exactly the same url.

    Both sides are unbounded, so the join is left to Spark's size-checked
    planner; adaptive execution splits a url that many posts and messages share.
    """
    left = posts.select("id", "subreddit", "url", F.col("score").alias("post_score"))
    right = articles.where(F.col("url").isNotNull()).select("record_key", "url")
    return left.join(right, "url").select("id", "subreddit", "record_key", "url", "post_score")


def top_negative_articles_daily(articles: DataFrame, model_outputs: DataFrame, k: int = 5,
                                model_version: str = predictions.DEFAULT_VERSION) -> DataFrame:
    """Each day's k most negative articles by stored probabilities."""
    probs = (predictions.score_probabilities(predictions.valid_outputs(
        model_outputs.where(F.col("model_version") == model_version)))
        .select("record_key", "Negative"))
    rows = (articles.where(F.col("published_ts").isNotNull())
            .select("record_key", "title", "url", F.to_date("published_ts").alias("day"))
            .join(probs, "record_key"))
    w = Window.partitionBy("day").orderBy(F.col("Negative").desc(), F.col("record_key").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "record_key", "title", "url", "Negative"))


def rolling_sentiment_share_7d(articles: DataFrame, model_outputs: DataFrame,
                               model_version: str = predictions.DEFAULT_VERSION,
                               days: int = 7) -> DataFrame:
    """Seven-day rolling label shares for every day from the first to the last.

    Daily counts are aggregated first; each day's counts are then added to
    the ``days`` windows that contain it, so no ordered window over the whole
    range is needed and every day of the range gets a row.
    """
    labels = predictions.labels_of_version(predictions.valid_outputs(model_outputs), model_version)
    daily = (articles.where(F.col("published_ts").isNotNull())
             .select("record_key", F.to_date("published_ts").alias("D"))
             .join(labels, "record_key")
             .groupBy("D").agg(
                 F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("Sentiments") == "Negative", True)).alias("neg"),
                 F.count(F.when(F.col("Sentiments") == "Neutral", True)).alias("neu"),
                 F.count(F.when(F.col("Sentiments") == "Positive", True)).alias("pos")))
    span = daily.agg(F.min("D").alias("lo"), F.max("D").alias("hi"))
    spine = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = daily.select(
        F.explode(F.sequence("D", F.date_add("D", days - 1))).alias("day"),
        "n", "neg", "neu", "pos")
    sums = spread.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n", "neg", "neu", "pos")])
    joined = spine.join(sums, "day", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    share = lambda c: F.when(n > 0, F.col(c) / n)
    return joined.select("day", n.cast("long").alias("window_rows"),
                         share("neg").alias("negative_share"),
                         share("neu").alias("neutral_share"),
                         share("pos").alias("positive_share"))
