-- Runs of at least five consecutive idle batches while records remained unread.
WITH d AS (SELECT DISTINCT * FROM offset_commits), b AS (
  SELECT group_id, topic, "partition", batch_id, bool_and(until_offset = from_offset) AS idle,
         min(until_offset) AS stuck_at, max(until_offset) AS hi
  FROM d GROUP BY ALL),
q AS (SELECT b.* FROM b JOIN topic_partitions t USING (topic, "partition")
      WHERE idle AND stuck_at = hi AND t.log_end_offset > stuck_at),
s AS (SELECT *, CASE WHEN lag(batch_id) OVER w = batch_id - 1 AND lag(stuck_at) OVER w = stuck_at
                     THEN 0 ELSE 1 END AS new_run
      FROM q WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY batch_id)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY group_id, topic, "partition" ORDER BY batch_id) AS run FROM s)
SELECT group_id, topic, "partition", min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       any_value(stuck_at) AS stuck_at
FROM r GROUP BY group_id, topic, "partition", run HAVING count(*) >= 5
