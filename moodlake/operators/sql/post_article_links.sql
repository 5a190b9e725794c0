-- Posts and news messages pointing at exactly the same url.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages WHERE topic = 'news_topic'),
t AS (SELECT *, try(decode(value)) AS txt FROM m),
r AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_body'
                 WHEN txt IS NULL THEN 'invalid_utf8'
                 WHEN NOT json_valid(txt) THEN 'not_json'
                 WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM t),
f AS (
  SELECT 'news_topic-' || "partition" || '-' || "offset" AS record_key, "partition", "offset", reason,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.title') END AS title,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.description') END AS description,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.url') END AS url,
         CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.publishedAt') END AS published_at
  FROM r),
decoded AS (
  SELECT *, try_strptime(regexp_replace(published_at, 'Z$', '+00:00'),
                         ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) AS published_ts
  FROM f),
articles AS (SELECT * FROM decoded WHERE reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, listing_id DESC, rank ASC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_seen,
         max(fetched_at) OVER (PARTITION BY id) AS last_seen
  FROM post_listings),
fetch_counts AS (SELECT id, count(DISTINCT listing_id) AS fetches FROM post_listings GROUP BY id),
latest AS (
  SELECT r.*, f.fetches FROM ranked r JOIN fetch_counts f USING (id) WHERE rn = 1)
SELECT l.id, l.subreddit, a.record_key, a.url, l.score AS post_score
FROM latest l JOIN articles a ON a.url = l.url
