-- The hundred most frequent words and their share of all tokens.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT word, count(*) AS total FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY total DESC, word) AS rank,
             total / sum(total) OVER () AS share FROM c)
SELECT CAST(rank AS INTEGER) AS rank, word, total, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 100
