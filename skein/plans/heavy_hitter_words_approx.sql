-- Per hour, words making up at least 1% of the hour's tokens (exact counts).
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '3600 seconds', received_at) AS hour_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT hour_start, word, count(*) AS total FROM t GROUP BY ALL),
n AS (SELECT hour_start, sum(total) AS n FROM c GROUP BY ALL)
SELECT hour_start, word, total AS approx_total FROM c JOIN n USING (hour_start) WHERE total >= 0.01 * n
