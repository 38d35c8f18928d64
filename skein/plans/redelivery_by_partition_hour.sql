-- Per topic partition and hour: deliveries, distinct records, redelivered records, extra copies.
WITH c AS (SELECT topic, "partition", "offset", time_bucket(INTERVAL '3600 seconds', "timestamp") AS hour_start,
                  count(*) AS copies
           FROM topic_records GROUP BY ALL)
SELECT topic, "partition", hour_start, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS records,
       count(*) FILTER (WHERE copies > 1) AS redelivered, CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM c GROUP BY ALL
