-- Ledger rows of a capped ingest from the log start, idle partitions included.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records), r AS (SELECT topic, "partition", "offset",
                  (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 10000 AS batch_id
           FROM p),
per AS (SELECT topic, "partition", batch_id, max("offset") + 1 AS u, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT max(batch_id) AS k FROM per),
grid AS (SELECT t.topic, t."partition", t.log_start_offset, b.batch_id
         FROM topic_partitions t, k, range(0, coalesce(k.k, 0) + 1) AS b(batch_id)),
j AS (SELECT g.*, per.u, per.n,
             max(per.u) OVER (PARTITION BY g.topic, g."partition" ORDER BY g.batch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_u
      FROM grid g LEFT JOIN per USING (topic, "partition", batch_id)),
f AS (SELECT *, CASE WHEN batch_id = 0 THEN log_start_offset ELSE coalesce(prev_u, log_start_offset) END AS from_offset FROM j)
SELECT 'g0' AS group_id, CAST(batch_id AS BIGINT) AS batch_id, topic, "partition", from_offset,
       coalesce(u, from_offset) AS until_offset, coalesce(n, 0) AS n_records
FROM f
