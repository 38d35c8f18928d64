-- Records group ingest-replay reads next: from its committed offsets, else the log start.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records), own AS (SELECT * FROM offset_commits WHERE group_id = 'ingest-replay'),
c AS (SELECT topic, "partition", max(until_offset) AS committed FROM own GROUP BY ALL),
s AS (SELECT t.topic, t."partition", coalesce(c.committed, t.log_start_offset) AS start_offset
      FROM topic_partitions t LEFT JOIN c USING (topic, "partition")
      WHERE t.topic IN (SELECT topic FROM own))
SELECT 'ingest-replay' AS group_id, p.topic, p."partition", p."offset", s.start_offset
FROM p JOIN s USING (topic, "partition") WHERE p."offset" >= s.start_offset
