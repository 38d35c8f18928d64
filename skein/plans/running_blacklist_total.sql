-- Per 10-second batch with tokens: hits on '3' or '5' and their running total.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '10 seconds', received_at) AS batch_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
b AS (SELECT batch_start, count(*) FILTER (WHERE word IN ('3', '5')) AS hits FROM t GROUP BY ALL)
SELECT batch_start, hits, CAST(sum(hits) OVER (ORDER BY batch_start) AS BIGINT) AS running_total FROM b
