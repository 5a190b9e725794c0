-- Deliveries, distinct messages and copies per topic partition.
WITH o AS (SELECT topic, "partition", "offset", count(*) AS c FROM topic_messages GROUP BY ALL)
SELECT topic, "partition", sum(c) AS deliveries, count(*) AS messages,
       count(*) FILTER (WHERE c > 1) AS redelivered, max(c) AS max_copies,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM o GROUP BY ALL
