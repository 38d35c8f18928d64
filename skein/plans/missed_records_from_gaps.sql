-- Records skipped where a group's committed ranges left a gap.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records), d AS (SELECT DISTINCT * FROM offset_commits), a AS (
  SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, "partition"
                                    ORDER BY batch_id, from_offset, until_offset) AS prev_until
  FROM d),
g AS (SELECT group_id, topic, "partition", batch_id, prev_until, from_offset FROM a WHERE from_offset > prev_until)
SELECT g.group_id, g.topic, g."partition", p."offset", min(g.batch_id) AS gap_batch
FROM g JOIN p ON p.topic = g.topic AND p."partition" = g."partition"
             AND p."offset" >= g.prev_until AND p."offset" < g.from_offset
GROUP BY ALL
