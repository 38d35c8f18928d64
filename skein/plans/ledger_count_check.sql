-- Ledger rows whose recorded record count differs from the records present in their range.
WITH d AS (SELECT DISTINCT * FROM offset_commits),
p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
c AS (SELECT d.group_id, d.batch_id, d.topic, d."partition", d.from_offset, d.until_offset, d.n_records,
             d.committed_at, count(p."offset") AS present
      FROM d LEFT JOIN p ON p.topic = d.topic AND p."partition" = d."partition"
                        AND p."offset" >= d.from_offset AND p."offset" < d.until_offset
      GROUP BY ALL)
SELECT group_id, batch_id, topic, "partition", from_offset, until_offset, n_records, present,
       n_records - present AS difference
FROM c WHERE present <> n_records
