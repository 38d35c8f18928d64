-- Per 30-second interval, the ten most frequent words (ties by word).
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '30 seconds', received_at) AS interval_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT interval_start, word, count(*) AS total FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY interval_start ORDER BY total DESC, word) AS rank FROM c)
SELECT interval_start, CAST(rank AS INTEGER) AS rank, word, total FROM r WHERE rank <= 10
