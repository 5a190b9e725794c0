-- News messages matching an active 'vaccines' phrase, with the matching phrase ids.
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
hits AS (SELECT a.record_key, p.phrase_id FROM articles a JOIN watch_phrases p
           ON p.topic = 'vaccines' AND p.active AND trim(p.phrase, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' AND (contains(lower(coalesce(a.title, '')), lower(p.phrase)) OR contains(lower(coalesce(a.description, '')), lower(p.phrase))))
SELECT a.record_key, a.title, a.description, list_sort(list(DISTINCT h.phrase_id)) AS matched_phrases
FROM articles a JOIN hits h USING (record_key)
GROUP BY a.record_key, a.title, a.description
