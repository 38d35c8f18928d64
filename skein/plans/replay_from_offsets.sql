-- Re-read the partitions of batch 10 of group ingest-main from that batch's start offsets.
WITH s AS (SELECT topic, "partition", min(from_offset) AS start_offset FROM offset_commits
           WHERE group_id = 'ingest-main' AND batch_id = 10 GROUP BY ALL),
p AS (SELECT topic, "partition", "offset", any_value(value) AS value FROM topic_records GROUP BY ALL)
SELECT p.topic, p."partition", p."offset", p.value, s.start_offset
FROM p JOIN s USING (topic, "partition") WHERE p."offset" >= s.start_offset
