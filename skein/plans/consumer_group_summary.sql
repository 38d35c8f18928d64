-- Groups with topics, partitions, batches, records and commit times.
WITH d AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, list_sort(list(DISTINCT topic)) AS topics, count(DISTINCT (topic, "partition")) AS n_partitions,
       count(DISTINCT batch_id) AS n_batches, CAST(sum(n_records) AS BIGINT) AS records_read,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM d GROUP BY group_id
