"""Explicit schemas (Spark DDL) of the feed tables and of the tables the jobs produce."""

from __future__ import annotations

# Ten columns of a post snapshot, in the order the snapshot CSV uses.
POST_SNAPSHOT_COLUMNS = (
    "id", "title", "author", "score", "upvote_ratio", "number_of_comments",
    "time", "permalink", "url", "subreddit_id",
)
# Header line of a post snapshot CSV document.
POST_HEADER = ",".join(POST_SNAPSHOT_COLUMNS)

# Fields of one news article message, as published on the news topic.
NEWS_MESSAGE_FIELDS = ("title", "description", "url", "publishedAt")

# The three common columns every feed is mapped to.
COMMON_COLUMNS = ("url", "public_post_comments", "published_date")

TOPIC_MESSAGES = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, "
    "timestamp TIMESTAMP, timestamp_type INT")

POST_LISTINGS = (
    "listing_id BIGINT, fetched_at TIMESTAMP, run_date STRING, subreddit STRING, "
    "rank INT, id STRING, title STRING, author STRING, score BIGINT, "
    "upvote_ratio DOUBLE, num_comments BIGINT, created_utc DOUBLE, "
    "permalink STRING, url STRING, subreddit_id STRING")

NEWS_RESPONSES = (
    "response_id BIGINT, requested_at TIMESTAMP, query STRING, window_from STRING, "
    "window_to STRING, status_code INT, status STRING, message STRING, "
    "total_results BIGINT, articles ARRAY<STRUCT<source: STRUCT<id: STRING, "
    "name: STRING>, author: STRING, title: STRING, description: STRING, "
    "url: STRING, publishedAt: STRING, content: STRING>>")

COMMON = (
    "record_key STRING, url STRING, public_post_comments STRING, "
    "published_date STRING")

SCORED = (
    "record_key STRING, url STRING, public_post_comments STRING, "
    "Sentiments STRING, published_date STRING")

POST_STATE = (
    "id STRING, subreddit STRING, subreddit_id STRING, title STRING, "
    "author STRING, score BIGINT, upvote_ratio DOUBLE, num_comments BIGINT, "
    "created_utc DOUBLE, url STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, "
    "fetches BIGINT")

SCORED_COLUMNS = ("record_key", "url", "public_post_comments", "Sentiments", "published_date")
COMMON_KEYED_COLUMNS = ("record_key", "url", "public_post_comments", "published_date")
