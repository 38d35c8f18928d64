-- Records, value bytes and tombstones per topic partition and minute.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", time_bucket(INTERVAL '60 seconds', "timestamp") AS minute_start,
       count(*) AS n_records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM p GROUP BY ALL
