-- Per sensor and hour: readings, temperatures and the last battery level.
WITH r AS (
  SELECT DISTINCT "partition", "offset", key, "timestamp" AS ts, TRY(decode(value)) AS body
  FROM topic_records WHERE topic = 'sensor-readings'
), j AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM r),
n AS (
  SELECT *, CASE WHEN json_type(doc, '$.bat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN json_extract(doc, '$.bat')::DOUBLE END AS bat,
         json_extract(doc, '$.temp')::DOUBLE AS temp
  FROM j WHERE json_type(doc, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), o AS (
  SELECT *, time_bucket(INTERVAL '1 hour', ts) AS hour_start,
         row_number() OVER (PARTITION BY key, time_bucket(INTERVAL '1 hour', ts)
                            ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS back
  FROM n
)
SELECT key, hour_start, count(*) AS readings, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(temp) AS temp_avg, max(bat) FILTER (back = 1) AS last_bat
FROM o GROUP BY key, hour_start
