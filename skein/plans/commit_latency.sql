-- Per ledger row with records: newest record read and seconds until the commit.
WITH d AS (SELECT DISTINCT * FROM offset_commits WHERE n_records > 0),
p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
j AS (SELECT d.*, max(p."timestamp") AS newest_record
      FROM d JOIN p ON p.topic = d.topic AND p."partition" = d."partition"
                   AND p."offset" >= d.from_offset AND p."offset" < d.until_offset
      GROUP BY ALL)
SELECT group_id, batch_id, topic, "partition", from_offset, newest_record, committed_at,
       (epoch_us(committed_at) - epoch_us(newest_record)) / 1e6 AS latency_s
FROM j
