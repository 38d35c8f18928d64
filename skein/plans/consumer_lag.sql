-- Per group and partition: committed offset, log end and lag.
WITH gt AS (SELECT DISTINCT group_id, topic FROM offset_commits),
c AS (SELECT group_id, topic, "partition", max(until_offset) AS committed FROM offset_commits GROUP BY ALL),
gp AS (SELECT gt.group_id, t.topic, t."partition", t.log_start_offset, t.log_end_offset, c.committed
       FROM gt JOIN topic_partitions t USING (topic)
       LEFT JOIN c ON c.group_id = gt.group_id AND c.topic = t.topic AND c."partition" = t."partition")
SELECT group_id, topic, "partition", committed, log_start_offset, log_end_offset,
       CASE WHEN committed IS NULL THEN log_end_offset - log_start_offset
            ELSE greatest(log_end_offset - committed, 0) END AS lag
FROM gp
