-- Gaps between merged successful poll windows of each query.
WITH w AS (
  SELECT query,
         try_strptime(window_from, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS s,
         try_strptime(window_to, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS e
  FROM news_responses WHERE status_code = 200 AND articles IS NOT NULL),
v AS (SELECT * FROM w WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
m AS (SELECT *, max(e) OVER (PARTITION BY query ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM v),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY query ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m),
iv AS (SELECT query, grp, min(s) AS s, max(e) AS e FROM g GROUP BY ALL),
gaps AS (SELECT query, e AS gap_start, lead(s) OVER (PARTITION BY query ORDER BY s) AS gap_end FROM iv)
SELECT query, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM gaps WHERE gap_end IS NOT NULL
