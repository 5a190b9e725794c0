-- One row per post: the winning snapshot's values, fetch span and fetch count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1)
SELECT id, subreddit, subreddit_id, title, author, score, upvote_ratio, num_comments, created_utc,
       url, first_seen, last_seen, fetches
FROM latest
