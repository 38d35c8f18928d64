-- Every word with the 10-second batch of its first occurrence and its count there.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '10 seconds', received_at) AS batch_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT batch_start, word, count(*) AS total FROM t GROUP BY ALL)
SELECT word, min(batch_start) AS first_batch_start, arg_min(total, batch_start) AS first_count
FROM c GROUP BY word
