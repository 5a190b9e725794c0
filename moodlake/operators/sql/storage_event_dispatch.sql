-- Jobs started by each storage notification.
WITH j AS (
  SELECT event_id, bucket, object_key,
         CASE WHEN bucket = 'raw-news-zone' THEN ['news_clean', 'combine_feeds_clean']
              WHEN bucket = 'raw-reddit-zone' THEN ['post_clean', 'combine_feeds_clean']
              WHEN bucket = 'combined-clean' AND object_key = 'clean_output_file.csv'
                THEN ['score_and_publish']
              ELSE []::VARCHAR[] END AS jobs
  FROM storage_events)
SELECT event_id, bucket, object_key, jobs,
       CASE WHEN len(jobs) > 0 THEN 'started' ELSE 'rejected' END AS status
FROM j
