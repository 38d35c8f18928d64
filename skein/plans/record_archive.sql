-- One row per block of 10,000 records of a partition, in offset order.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", coalesce(octet_length("value"), 0) AS bytes
  FROM topic_records),
blocks AS (
  SELECT *, (row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1) // 10000 AS block
  FROM records)
SELECT topic, "partition", block, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS n_records, min("timestamp") AS first_time, max("timestamp") AS last_time,
       sum(bytes)::BIGINT AS value_bytes
FROM blocks GROUP BY topic, "partition", block
