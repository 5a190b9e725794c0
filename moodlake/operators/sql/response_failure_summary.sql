-- Responses per status and failure reason, with accepted and empty article counts.
WITH r AS (
  SELECT status_code,
         CASE WHEN status_code = 200 AND articles IS NOT NULL THEN NULL
              ELSE coalesce(message, 'Unknown error') END AS reason,
         CASE WHEN status_code = 200 AND articles IS NOT NULL THEN len(articles) END AS n
  FROM news_responses)
SELECT status_code, reason, count(*) AS responses, coalesce(sum(n), 0) AS articles,
       count(*) FILTER (WHERE n = 0) AS empty
FROM r GROUP BY ALL
