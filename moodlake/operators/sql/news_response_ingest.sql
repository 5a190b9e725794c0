-- One row per article of accepted responses, in list order.
WITH acc AS (
  SELECT response_id, articles FROM news_responses
  WHERE status_code = 200 AND articles IS NOT NULL AND len(articles) > 0),
p AS (SELECT response_id, articles, unnest(range(1, len(articles) + 1)) AS position FROM acc)
SELECT response_id, position::INTEGER AS position, articles[position].title AS title,
       articles[position].description AS description, articles[position].url AS url,
       articles[position].publishedAt AS published_at
FROM p
