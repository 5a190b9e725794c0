-- Each community's top 300 posts by latest score, then id.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) AS pos FROM latest)
SELECT subreddit, pos::INTEGER AS rank, id, title, author, score FROM r WHERE pos <= 300
