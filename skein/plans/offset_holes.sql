-- Maximal runs of missing offsets inside each partition's retained log.
WITH o AS (
  SELECT DISTINCT r.topic, r."partition", r."offset"
  FROM topic_records r JOIN topic_partitions t USING (topic, "partition")
  WHERE r."offset" >= t.log_start_offset AND r."offset" < t.log_end_offset),
marks AS (
  SELECT topic, "partition", "offset" AS o FROM o
  UNION ALL SELECT topic, "partition", log_start_offset - 1 FROM topic_partitions
  UNION ALL SELECT topic, "partition", log_end_offset FROM topic_partitions),
g AS (SELECT topic, "partition", lag(o) OVER (PARTITION BY topic, "partition" ORDER BY o) AS prev, o
      FROM marks)
SELECT topic, "partition", prev + 1 AS hole_from, o AS hole_until, o - prev - 1 AS size
FROM g WHERE o - prev > 1
