-- Keys with at least 1% of their topic's records.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
), k AS (SELECT topic, "key", count(*) AS n_records, count(DISTINCT "partition") AS n_partitions
           FROM p GROUP BY topic, "key"),
t AS (SELECT topic, count(*) AS n FROM p GROUP BY topic)
SELECT topic, "key", n_records, n_records / n AS share, n_partitions
FROM k JOIN t USING (topic) WHERE n_records / n >= 0.01
