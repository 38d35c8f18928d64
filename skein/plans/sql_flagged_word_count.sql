-- Per 10-second arrival batch: each word, its blacklist flag ('3' or '5') and its count.
WITH l AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (
  SELECT time_bucket(INTERVAL '10 seconds', received_at) AS batch_start,
         unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM l
)
SELECT batch_start, word, word IN ('3', '5') AS "blackListed", count(*) AS total
FROM t GROUP BY ALL
