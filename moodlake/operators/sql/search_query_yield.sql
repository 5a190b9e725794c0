-- Per query: responses, failures, articles, distinct urls and urls found first.
WITH flagged AS (
  SELECT *, coalesce(status_code = 200 AND articles IS NOT NULL, false) AS ok FROM news_responses),
pq AS (
  SELECT query, count(*) AS responses, count(*) FILTER (WHERE NOT ok) AS failed,
         coalesce(sum(len(articles)) FILTER (WHERE ok), 0) AS articles
  FROM flagged GROUP BY query),
e AS (
  SELECT query, response_id, requested_at, a.url AS url
  FROM (SELECT query, response_id, requested_at, unnest(articles) AS a FROM flagged WHERE ok)
  WHERE a.url IS NOT NULL),
du AS (SELECT query, count(DISTINCT url) AS distinct_urls FROM e GROUP BY query),
fr AS (SELECT url, query, row_number() OVER (PARTITION BY url ORDER BY requested_at, response_id) AS rn
       FROM e),
nu AS (SELECT query, count(*) AS new_urls FROM fr WHERE rn = 1 GROUP BY query)
SELECT pq.query, responses, failed, articles, coalesce(distinct_urls, 0) AS distinct_urls,
       coalesce(new_urls, 0) AS new_urls
FROM pq LEFT JOIN du USING (query) LEFT JOIN nu USING (query)
