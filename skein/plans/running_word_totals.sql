-- Per 10-second batch and word: the batch count and the count since the first batch.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '10 seconds', received_at) AS batch_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT batch_start, word, count(*) AS batch_total FROM t GROUP BY ALL)
SELECT batch_start, word, batch_total,
       CAST(sum(batch_total) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS running_total
FROM c
