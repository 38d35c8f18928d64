-- Word counts per one-minute send-time window, dropping lines behind a 10-minute watermark.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), k AS (SELECT *, time_bucket(INTERVAL '10 seconds', received_at) AS b FROM l WHERE sent_at IS NOT NULL),
m AS (SELECT b, max(sent_at) AS mx FROM k GROUP BY b),
wm AS (SELECT b, max(mx) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 10 MINUTE AS wm FROM m),
kept AS (SELECT k.* FROM k JOIN wm USING (b) WHERE wm.wm IS NULL OR k.sent_at >= wm.wm),
t AS (SELECT time_bucket(INTERVAL '60 seconds', sent_at) AS window_start, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM kept)
SELECT window_start, word, count(*) AS total FROM t GROUP BY ALL
