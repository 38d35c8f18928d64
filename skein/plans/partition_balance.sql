-- Per topic: spread of its distinct records over the broker's partitions.
WITH h AS (SELECT topic, "partition", count(DISTINCT "offset") AS n FROM topic_records GROUP BY ALL),
l AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
s AS (SELECT coalesce(l.topic, h.topic) AS topic, coalesce(h.n, 0) AS n
      FROM l FULL JOIN h ON l.topic = h.topic AND l."partition" = h."partition")
SELECT topic, count(*) AS n_partitions, CAST(sum(n) AS BIGINT) AS n_records, min(n) AS min_records,
       max(n) AS max_records, avg(n) AS mean_records, max(n) / sum(n) AS max_share, max(n) / avg(n) AS max_to_mean
FROM s GROUP BY topic
