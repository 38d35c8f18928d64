-- Word counts over 30-second windows sliding every 10 seconds.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '10 seconds', received_at) AS s, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT s, word, count(*) AS total FROM t GROUP BY ALL),
w AS (SELECT s - INTERVAL (k * 10) SECOND AS window_start, word, total
      FROM c, range(0, 3) AS r(k))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word,
       CAST(sum(total) AS BIGINT) AS total
FROM w GROUP BY ALL
