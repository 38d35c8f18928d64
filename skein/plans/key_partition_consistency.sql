-- Keys found in more than one partition of a topic.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "key", list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS n_records
FROM p WHERE "key" IS NOT NULL GROUP BY topic, "key" HAVING count(DISTINCT "partition") >= 2
