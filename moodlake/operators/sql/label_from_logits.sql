-- Three-way label and star rating per distinct model output.
WITH d AS (SELECT DISTINCT record_key, model_version, logits FROM model_outputs),
v AS (
  SELECT record_key, model_version, logits,
         coalesce(len(logits) = 5 AND len(list_filter(logits, lambda x: x IS NOT NULL AND NOT isnan(x)
                  AND NOT isinf(x))) = 5, false) AS ok
  FROM d),
e AS (
  SELECT *, CASE WHEN ok THEN list_transform(logits, lambda x: exp(x - list_max(logits))) END AS ex
  FROM v),
p AS (
  SELECT *, ex[1] + ex[2] + ex[3] + ex[4] + ex[5] AS s FROM e),
probs AS (
  SELECT record_key, model_version, logits, ok,
         ex[1] / s + ex[2] / s AS neg, ex[3] / s AS neu, ex[4] / s + ex[5] / s AS pos
  FROM p),
labels AS (
  SELECT record_key, model_version,
         CASE WHEN NOT ok THEN NULL
              WHEN neg >= neu AND neg >= pos THEN 'Negative'
              WHEN neu >= pos THEN 'Neutral' ELSE 'Positive' END AS Sentiments,
         CASE WHEN ok THEN list_position(logits, list_max(logits)) END::INTEGER AS stars
  FROM probs)
SELECT record_key, model_version, Sentiments, stars FROM labels
