-- Per 10-second batch, the first twenty flagged counts with cells cut to 20 characters.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '10 seconds', received_at) AS batch_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT batch_start, word, count(*) AS total FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, word) AS rank FROM c)
SELECT batch_start, CAST(rank AS INTEGER) AS rank,
       CASE WHEN length(word) <= 20 THEN word ELSE left(word, 17) || '...' END AS word_cell,
       word IN ('3', '5') AS "blackListed", total
FROM r WHERE rank <= 20
