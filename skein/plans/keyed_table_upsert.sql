-- Newest value per (topic, key); a tombstone winner deletes the key.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
), w AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key"
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM p WHERE "key" IS NOT NULL)
SELECT topic, "key", value, "timestamp", "partition", "offset" FROM w WHERE rn = 1 AND value IS NOT NULL
