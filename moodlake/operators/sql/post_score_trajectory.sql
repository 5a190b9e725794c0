-- Score change of each post from one fetch to the next.
WITH s0 AS (
  SELECT *, row_number() OVER (PARTITION BY id, listing_id ORDER BY rank) AS rn FROM post_listings),
s AS (SELECT id, listing_id, fetched_at, score FROM s0 WHERE rn = 1)
SELECT id, listing_id, fetched_at, score,
       lag(score) OVER w AS prev_score,
       score - lag(score) OVER w AS score_delta,
       (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9 AS hours_since_prev
FROM s WINDOW w AS (PARTITION BY id ORDER BY fetched_at, listing_id)
