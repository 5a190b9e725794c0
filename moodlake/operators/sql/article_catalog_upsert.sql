-- One current row per article url over all accepted responses.
WITH acc AS (
  SELECT response_id, requested_at, articles FROM news_responses
  WHERE status_code = 200 AND articles IS NOT NULL AND len(articles) > 0),
p AS (SELECT response_id, requested_at, articles, unnest(range(1, len(articles) + 1)) AS position FROM acc),
e AS (SELECT response_id, requested_at, position, articles[position] AS a FROM p),
u AS (SELECT *, a.url AS url,
             row_number() OVER (PARTITION BY a.url ORDER BY requested_at DESC, response_id DESC, position ASC) AS rn,
             min(requested_at) OVER (PARTITION BY a.url) AS first_seen,
             max(requested_at) OVER (PARTITION BY a.url) AS last_seen
      FROM e WHERE a.url IS NOT NULL),
n AS (SELECT url, count(DISTINCT response_id) AS responses FROM u GROUP BY url)
SELECT u.url, a.title AS title, a.description AS description, a.author AS author,
       a.source.name AS source_name, a.publishedAt AS published_at, first_seen, last_seen, n.responses
FROM u JOIN n USING (url) WHERE rn = 1
