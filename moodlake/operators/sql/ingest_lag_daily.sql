-- Per arrival day: messages, unparsed, late, future and the longest lag in hours.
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
arr AS (SELECT 'news_topic-' || "partition" || '-' || "offset" AS record_key, min("timestamp") AS arrival
        FROM topic_messages WHERE topic = 'news_topic' GROUP BY ALL),
x AS (SELECT CAST(arr.arrival AT TIME ZONE 'UTC' AS DATE) AS day, a.published_ts,
             (epoch_us(arr.arrival) - epoch_us(a.published_ts)) / 3.6e9 AS lag
      FROM articles a JOIN arr USING (record_key))
SELECT day, count(*) AS messages, count(*) FILTER (WHERE published_ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE lag > 24) AS late, count(*) FILTER (WHERE lag < 0) AS future,
       max(lag) AS max_lag_hours
FROM x GROUP BY day
