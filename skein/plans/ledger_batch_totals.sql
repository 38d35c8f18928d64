-- Per group and batch: records, partitions, idle partitions and latest commit.
WITH d AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, batch_id, CAST(sum(n_records) AS BIGINT) AS n_records,
       count(DISTINCT (topic, "partition")) AS partitions,
       count(*) FILTER (WHERE until_offset = from_offset) AS idle, max(committed_at) AS committed_at
FROM d GROUP BY ALL
