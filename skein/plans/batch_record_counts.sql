-- Records per capped batch and topic, with the batch total.
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records), r AS (SELECT topic, "partition", "offset",
                  (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 10000 AS batch_id
           FROM p), c AS (SELECT CAST(batch_id AS BIGINT) AS batch_id, topic, count(*) AS n_records FROM r GROUP BY ALL)
SELECT batch_id, topic, n_records, CAST(sum(n_records) OVER (PARTITION BY batch_id) AS BIGINT) AS batch_total FROM c
