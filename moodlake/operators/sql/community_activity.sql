-- Every community with its posts, authors, mean upvote ratio and best score.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1),
s AS (SELECT subreddit_id, count(DISTINCT id) AS posts, count(DISTINCT author) AS authors,
             avg(upvote_ratio) AS avg_upvote_ratio, max(score) AS top_score
      FROM latest GROUP BY subreddit_id)
SELECT c.subreddit_id, c.name, c.subscribers, coalesce(s.posts, 0) AS posts,
       coalesce(s.authors, 0) AS authors, s.avg_upvote_ratio, s.top_score
FROM communities c LEFT JOIN s USING (subreddit_id)
