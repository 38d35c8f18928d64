-- Per topic: records, tombstones, keys and keys currently deleted.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
), w AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "key"
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM p WHERE "key" IS NOT NULL),
k AS (SELECT topic, count(*) AS keys, count(*) FILTER (WHERE value IS NULL) AS deleted_keys
      FROM w WHERE rn = 1 GROUP BY topic),
c AS (SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS tombstones
      FROM p GROUP BY topic)
SELECT topic, n_records, tombstones, coalesce(keys, 0) AS keys, coalesce(deleted_keys, 0) AS deleted_keys
FROM c LEFT JOIN k USING (topic)
