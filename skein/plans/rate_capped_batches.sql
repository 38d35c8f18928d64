-- Every record with its batch under a cap of 10,000 records per partition per batch.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records), r AS (SELECT topic, "partition", "offset",
                  (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 10000 AS batch_id
           FROM p)
SELECT topic, "partition", "offset", CAST(batch_id AS BIGINT) AS batch_id FROM r
