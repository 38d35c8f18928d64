-- Records more than a minute older than the newest earlier offset of their partition.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
), h AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM p)
SELECT topic, "partition", "offset", "timestamp", high_mark,
       (epoch_us(high_mark) - epoch_us("timestamp")) / 1e6 AS delay_s
FROM h WHERE epoch_us(high_mark) - epoch_us("timestamp") > 60000000
