-- Exact records and distinct keys per topic partition, to check the estimate against.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", count(*) AS n_records, count(DISTINCT "key") AS approx_keys
FROM p GROUP BY topic, "partition"
