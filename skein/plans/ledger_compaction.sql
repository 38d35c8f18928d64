-- One row per group, batch and partition: the latest write, and the number of writes.
WITH w AS (SELECT *, row_number() OVER (PARTITION BY group_id, batch_id, topic, "partition"
                                        ORDER BY committed_at DESC, until_offset DESC, from_offset DESC) AS rn,
                  count(*) OVER (PARTITION BY group_id, batch_id, topic, "partition") AS writes
           FROM offset_commits)
SELECT group_id, batch_id, topic, "partition", from_offset, until_offset, n_records, committed_at, writes
FROM w WHERE rn = 1
