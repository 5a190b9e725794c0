-- Posts per community, creation day and stand-in label of the latest title.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1),
lg AS (SELECT id, subreddit_id, strftime(to_timestamp(created_utc), '%Y/%m/%d') AS day, title,
              CASE WHEN title IS NOT NULL AND title <> '' THEN
                list_transform(range(5), lambda i: ('0x' || substr(md5(title), 2 * i::INTEGER + 1, 2))::INTEGER / 64.0)
              END AS l
       FROM latest),
ex AS (SELECT *, list_transform(l, lambda x: exp(x - list_max(l))) AS e FROM lg),
pr AS (SELECT *, e[1] + e[2] + e[3] + e[4] + e[5] AS s FROM ex),
lab AS (SELECT id, subreddit_id, day,
               CASE WHEN l IS NULL THEN NULL
                    WHEN e[1] / s + e[2] / s >= e[3] / s AND e[1] / s + e[2] / s >= e[4] / s + e[5] / s THEN 'Negative'
                    WHEN e[3] / s >= e[4] / s + e[5] / s THEN 'Neutral' ELSE 'Positive' END AS Sentiments
        FROM pr),
c AS (SELECT subreddit_id, day, Sentiments, count(DISTINCT id) AS posts FROM lab GROUP BY ALL)
SELECT c.subreddit_id, m.name, c.day, c.Sentiments, c.posts
FROM c LEFT JOIN communities m USING (subreddit_id)
