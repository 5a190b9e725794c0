"""Entry points of the analytic queries: each reads the feed tables under
``root`` and returns the lazy result DataFrame of one operator chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import (clusters, messages, news, posts, predictions, responses,
                                storage)
from moodlake.plans import dispatch, versions
from moodlake.session import output_dir, prepare
from moodlake.sources.tables import read_table
from moodlake.streaming.landing import split_landing

# Default range of time_range_filter: the whole span the feeds cover.
DEFAULT_RANGE = ("2026-03-01T00:00:00Z", "2026-07-01T00:00:00Z")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return messages.news_articles(_t(spark, root, "topic_messages"))


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.latest_snapshots(_t(spark, root, "post_listings"))


# --- topic messages ---------------------------------------------------------------

def run_news_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct news-topic message decoded, with a reason when it cannot be."""
    return messages.news_message_decode(_t(spark, root, "topic_messages"))


def run_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable messages per topic and reason."""
    return messages.reject_summary(_t(spark, root, "topic_messages"))


def run_redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct messages and copies per topic partition."""
    return messages.redelivery_audit(_t(spark, root, "topic_messages"))


# --- news articles ----------------------------------------------------------------

def run_phrase_filter(spark: SparkSession, root: str, topic: str = "vaccines") -> DataFrame:
    """News messages matching an active phrase of ``topic``, with the phrase ids."""
    return news.phrase_filter(_articles(spark, root), _t(spark, root, "watch_phrases"), topic)


def run_phrase_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matching news messages per watch phrase."""
    return news.phrase_match_counts(_articles(spark, root), _t(spark, root, "watch_phrases"))


def run_phrase_topic_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily label counts of the messages each phrase topic selects."""
    return news.phrase_topic_daily_sentiment(_articles(spark, root),
                                             _t(spark, root, "watch_phrases"),
                                             _t(spark, root, "model_outputs"))


def run_phrase_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """News messages per phrase topic and publication day."""
    return news.phrase_daily_volume(_articles(spark, root), _t(spark, root, "watch_phrases"))


def run_time_range_filter(spark: SparkSession, root: str, lo: str = DEFAULT_RANGE[0],
                          hi: str = DEFAULT_RANGE[1]) -> DataFrame:
    """News messages published in ``[lo, hi)``."""
    return news.time_range_filter(_articles(spark, root), lo, hi)


def run_latest_articles(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest ``n`` news messages by publication time."""
    return news.latest_articles(_articles(spark, root), n)


def run_latest_published(spark: SparkSession, root: str) -> DataFrame:
    """The latest publication instant, the poll cursor."""
    return news.latest_published(_articles(spark, root))


def run_syndicated_urls(spark: SparkSession, root: str) -> DataFrame:
    """Urls carried by two or more news messages."""
    return news.syndicated_urls(_articles(spark, root))


def run_ingest_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: late, unparsed and future-dated messages and the longest lag."""
    return news.ingest_lag_daily(_articles(spark, root))


def run_outlet_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stored-label counts per outlet host."""
    return news.outlet_sentiment(_articles(spark, root), _t(spark, root, "model_outputs"))


def run_approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter outlet hosts with their message counts."""
    return news.approx_top_hosts(_articles(spark, root))


def run_top_negative_articles_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` most negative articles by stored probabilities."""
    return news.top_negative_articles_daily(_articles(spark, root),
                                            _t(spark, root, "model_outputs"), k)


def run_rolling_sentiment_share_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling label shares for every day of the range."""
    return news.rolling_sentiment_share_7d(_articles(spark, root),
                                           _t(spark, root, "model_outputs"))


def run_post_article_links(spark: SparkSession, root: str) -> DataFrame:
    """Posts and news messages pointing at the same url."""
    return news.post_article_links(_posts(spark, root), _articles(spark, root))


def run_story_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected stories over shared urls or normalized titles."""
    return clusters.story_clusters(_posts(spark, root), _articles(spark, root))


# --- model outputs ---------------------------------------------------------------

def run_score_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Three-way probabilities per stored model output."""
    return predictions.score_probabilities(_t(spark, root, "model_outputs"))


def run_label_from_logits(spark: SparkSession, root: str) -> DataFrame:
    """Three-way label and star rating per stored model output."""
    return predictions.label_from_logits(_t(spark, root, "model_outputs"))


def run_attach_predictions(spark: SparkSession, root: str,
                           model_version: str = predictions.DEFAULT_VERSION) -> DataFrame:
    """News records with one version's stored label, attached by key."""
    return predictions.attach_predictions(_articles(spark, root),
                                          _t(spark, root, "model_outputs"), model_version)


def run_prediction_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Per model version: records, predicted, missing, extra and repeated keys,
    over news records and rated texts."""
    news_keys = _articles(spark, root).select("record_key")
    rated_keys = (_t(spark, root, "rated_texts").select("text_id").distinct()
                  .select(predictions.rated_key("text_id").alias("record_key")))
    return predictions.prediction_count_check(news_keys.unionByName(rated_keys),
                                              _t(spark, root, "model_outputs"))


def run_model_version_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Label pairs of two model versions over records both scored."""
    return predictions.model_version_agreement(_t(spark, root, "model_outputs"))


def run_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Records and shares per model version and star rating."""
    return predictions.star_distribution(_t(spark, root, "model_outputs"))


def run_scorer_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of stored labels against human star ratings."""
    return predictions.scorer_accuracy(_t(spark, root, "rated_texts"),
                                       _t(spark, root, "model_outputs"))


# --- post listings ----------------------------------------------------------------

def run_post_current_state(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Upsert the listings into the stored post state table and return its view."""
    path = f"{out_dir or output_dir(spark, root)}/post_state"
    stored, target = versions.current(spark, path), versions.new_version(spark, path)
    state = posts.PostState.read(spark, stored) if stored else None
    posts.merge_post_state(state, _t(spark, root, "post_listings")).write(target)
    versions.publish(spark, target)
    return posts.post_state_view(posts.PostState.read(spark, target))


def run_post_score_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Score change of each post from one fetch to the next."""
    return posts.post_score_trajectory(_t(spark, root, "post_listings"))


def run_top_posts(spark: SparkSession, root: str, k: int = 300) -> DataFrame:
    """Each community's top ``k`` posts by latest score."""
    return posts.top_posts(_t(spark, root, "post_listings"), k)


def run_community_filter(spark: SparkSession, root: str, community: str = "shotwatch") -> DataFrame:
    """The fetched rows of one community, compared ignoring case."""
    return posts.community_filter(_t(spark, root, "post_listings"), community)


def run_author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts, communities and total latest score per author."""
    return posts.author_activity(_t(spark, root, "post_listings"))


def run_community_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every community with its posts, authors, mean upvote ratio and best score."""
    return posts.community_activity(_t(spark, root, "communities"),
                                    _t(spark, root, "post_listings"))


def run_community_linked_hosts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts each community links to most."""
    return posts.community_linked_hosts(_t(spark, root, "post_listings"), k)


def run_community_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts per community, creation day and title label."""
    return posts.community_daily_sentiment(_t(spark, root, "post_listings"),
                                           _t(spark, root, "communities"))


def run_community_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    """Posts and label shares per community."""
    return posts.community_sentiment_share(_t(spark, root, "post_listings"),
                                           _t(spark, root, "communities"))


def run_approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Exact posts and approximate distinct authors per community."""
    return posts.approx_distinct_authors(_t(spark, root, "post_listings"))


def run_approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score quantiles per community."""
    return posts.approx_score_quantiles(_t(spark, root, "post_listings"))


def run_validate_run_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rows per run date and whether it is a strict yyyyMMdd date."""
    return posts.validate_run_dates(_t(spark, root, "post_listings"))


# --- search responses ---------------------------------------------------------------

def run_response_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per status and failure reason."""
    return responses.response_failure_summary(_t(spark, root, "news_responses"))


def run_search_query_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per query: responses, failures, articles and new urls."""
    return responses.search_query_yield(_t(spark, root, "news_responses"))


def run_article_catalog_upsert(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """Upsert the responses into the stored article catalog and return its view."""
    path = f"{out_dir or output_dir(spark, root)}/article_catalog"
    stored, target = versions.current(spark, path), versions.new_version(spark, path)
    catalog = responses.ArticleCatalog.read(spark, stored) if stored else None
    responses.merge_article_catalog(catalog, _t(spark, root, "news_responses")).write(target)
    versions.publish(spark, target)
    return responses.article_catalog_view(responses.ArticleCatalog.read(spark, target))


def run_poll_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time not covered by successful polls of each query."""
    return responses.poll_coverage_gaps(_t(spark, root, "news_responses"))


# --- storage notifications -----------------------------------------------------------

def run_storage_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of each storage notification."""
    return storage.storage_event_dedup(_t(spark, root, "storage_events"))


def run_storage_event_dispatch(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """Start the jobs that the storage notifications call for; return the routing table."""
    events = _t(spark, root, "storage_events")
    dispatch.start_dispatched_jobs(spark, root, events, dispatch.default_jobs(out_dir))
    return storage.storage_event_dispatch(events)


def run_landing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Messages that never reached the raw zone, and raw objects that no message explains."""
    topic = _t(spark, root, "topic_messages").where(
        F.col("topic").isin(messages.NEWS_TOPIC, messages.POSTS_TOPIC))
    landed, _ = split_landing(messages.distinct_messages(topic).withColumnRenamed("arrival", "timestamp"))
    return storage.landing_reconcile(landed, _t(spark, root, "storage_events"))


def run_emerging_phrases(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Two-word phrases that news messages use more and more, as new watch phrases."""
    return news.emerging_phrases(_articles(spark, root), _t(spark, root, "watch_phrases"), k)
