-- Per committed batch and partition: the next snapshot of the log end, and the lag against it.
WITH c AS (
  SELECT DISTINCT group_id, batch_id, topic, "partition", until_offset, committed_at FROM offset_commits
), s AS (
  SELECT DISTINCT topic, "partition", snapshot_at, log_end_offset
  FROM partition_snapshots WHERE log_end_offset IS NOT NULL
)
SELECT c.*, s.snapshot_at, s.log_end_offset,
       CASE WHEN s.log_end_offset IS NOT NULL
            THEN greatest(s.log_end_offset - c.until_offset, 0) END AS lag
FROM c ASOF LEFT JOIN s
  ON c.topic = s.topic AND c."partition" = s."partition" AND c.committed_at <= s.snapshot_at
