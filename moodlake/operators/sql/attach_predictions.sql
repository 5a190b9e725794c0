-- News records with their stored bert5-v1 label, NULL when absent or invalid.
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
d AS (SELECT DISTINCT record_key, model_version, logits FROM model_outputs),
v AS (
  SELECT record_key, model_version, logits,
         coalesce(len(logits) = 5 AND len(list_filter(logits, lambda x: x IS NOT NULL AND NOT isnan(x)
                  AND NOT isinf(x))) = 5, false) AS ok
  FROM d),
e AS (
  SELECT *, CASE WHEN ok THEN list_transform(logits, lambda x: exp(x - list_max(logits))) END AS ex
  FROM v),
p AS (
  SELECT *, ex[1] + ex[2] + ex[3] + ex[4] + ex[5] AS s FROM e),
probs AS (
  SELECT record_key, model_version, logits, ok,
         ex[1] / s + ex[2] / s AS neg, ex[3] / s AS neu, ex[4] / s + ex[5] / s AS pos
  FROM p),
labels AS (
  SELECT record_key, model_version,
         CASE WHEN NOT ok THEN NULL
              WHEN neg >= neu AND neg >= pos THEN 'Negative'
              WHEN neu >= pos THEN 'Neutral' ELSE 'Positive' END AS Sentiments,
         CASE WHEN ok THEN list_position(logits, list_max(logits)) END::INTEGER AS stars
  FROM probs)
SELECT a.record_key, a.url, a.description AS public_post_comments, l.Sentiments
FROM articles a LEFT JOIN labels l ON l.record_key = a.record_key AND l.model_version = 'bert5-v1'
