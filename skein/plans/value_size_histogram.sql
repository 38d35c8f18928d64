-- Value sizes per topic in power-of-two buckets.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
), s AS (SELECT topic, octet_length(value) AS n FROM p WHERE value IS NOT NULL),
b AS (SELECT topic, n, CAST(CASE WHEN n = 0 THEN 0 ELSE floor(log2(n)) + 1 END AS INTEGER) AS bucket FROM s)
SELECT topic, bucket, CAST(CASE WHEN bucket = 0 THEN 0 ELSE 2 ** (bucket - 1) END AS BIGINT) AS low_bytes,
       count(*) AS n_records, max(n) AS max_bytes
FROM b GROUP BY topic, bucket
