-- Per author (NULL as 'None'): posts, communities, total latest score, first post.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1)
SELECT coalesce(author, 'None') AS author, count(DISTINCT id) AS posts,
       count(DISTINCT subreddit_id) AS communities, sum(score) AS total_score,
       to_timestamp(min(created_utc)) AS first_post
FROM latest GROUP BY 1
