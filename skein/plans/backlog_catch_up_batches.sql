-- Per group and partition: unread records and the capped batches they need.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records), gt AS (SELECT DISTINCT group_id, topic FROM offset_commits),
c AS (SELECT group_id, topic, "partition", max(until_offset) AS committed FROM offset_commits GROUP BY ALL),
gp AS (SELECT gt.group_id, t.topic, t."partition", t.log_start_offset, t.log_end_offset, c.committed
       FROM gt JOIN topic_partitions t USING (topic)
       LEFT JOIN c ON c.group_id = gt.group_id AND c.topic = t.topic AND c."partition" = t."partition"), s AS (SELECT group_id, topic, "partition", coalesce(committed, log_start_offset) AS committed FROM gp)
SELECT s.group_id, s.topic, s."partition", s.committed, count(p."offset") AS backlog,
       CAST(ceil(count(p."offset") / 10000) AS BIGINT) AS batches_needed
FROM s LEFT JOIN p ON p.topic = s.topic AND p."partition" = s."partition" AND p."offset" >= s.committed
GROUP BY ALL
