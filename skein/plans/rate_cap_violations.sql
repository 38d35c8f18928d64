-- Ledger rows reading more than 10,000 records of one partition in one batch.
WITH d AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, batch_id, topic, "partition", from_offset, until_offset, n_records, n_records - 10000 AS excess
FROM d WHERE n_records > 10000
