-- The first delivery of each storage notification sequencer.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sequencer ORDER BY event_time, event_id) AS rn,
         count(*) OVER (PARTITION BY sequencer) AS deliveries
  FROM storage_events)
SELECT sequencer, event_id, event_time, event_name, bucket, object_key, size, deliveries
FROM r WHERE rn = 1
