-- Ledger rows labelled first, ok, gap or overlap.
WITH d AS (SELECT DISTINCT * FROM offset_commits), a AS (
  SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, "partition"
                                    ORDER BY batch_id, from_offset, until_offset) AS prev_until
  FROM d)
SELECT group_id, batch_id, topic, "partition", from_offset, until_offset, n_records, prev_until,
       CASE WHEN prev_until IS NULL THEN 'first' WHEN from_offset = prev_until THEN 'ok'
            WHEN from_offset > prev_until THEN 'gap' ELSE 'overlap' END AS label
FROM a
