-- Per model version: records, predicted, missing, extra and repeated keys.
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
records AS (SELECT record_key FROM articles
            UNION SELECT 'rated-' || text_id FROM rated_texts),
preds AS (SELECT model_version, record_key, count(*) AS n
          FROM (SELECT DISTINCT model_version, record_key, logits, scored_at FROM model_outputs)
          GROUP BY ALL),
flagged AS (SELECT p.*, r.record_key IS NOT NULL AS matched FROM preds p LEFT JOIN records r USING (record_key)),
v AS (SELECT model_version, count(*) FILTER (WHERE matched) AS predicted,
             count(*) FILTER (WHERE NOT matched) AS extra, count(*) FILTER (WHERE n >= 2) AS repeated
      FROM flagged GROUP BY model_version),
total AS (SELECT count(*) AS records FROM records)
SELECT model_version, records, predicted, records - predicted AS missing, extra, repeated,
       records - predicted = 0 AND extra = 0 AND repeated = 0 AS publishable
FROM v, total
