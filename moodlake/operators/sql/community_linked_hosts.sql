-- The 10 hosts each community's posts link to most.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1),
h AS (SELECT id, subreddit_id, lower(regexp_extract(url, '(?s)^.*?://([^/:?#]*)', 1)) AS host
      FROM latest WHERE strpos(url, '://') > 0),
c AS (SELECT subreddit_id, host, count(DISTINCT id) AS posts FROM h GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY subreddit_id ORDER BY posts DESC, host ASC) AS pos FROM c)
SELECT subreddit_id, pos::INTEGER AS rank, host, posts FROM r WHERE pos <= 10
