-- Per relay and hour of arrival: tokens, watch-list hits and distinct words hit.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), a AS (SELECT source, time_bucket(INTERVAL '3600 seconds', received_at) AS hour_start, CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM l),
t AS (SELECT source, hour_start, unnest(CASE WHEN len(toks) = 0 THEN [NULL]::VARCHAR[] ELSE toks END) AS word FROM a),
w AS (SELECT DISTINCT word FROM watch_words WHERE word IS NOT NULL)
SELECT source, hour_start, count(t.word) AS tokens, count(w.word) AS hits,
       count(DISTINCT w.word) AS hit_words
FROM t LEFT JOIN w ON t.word = w.word GROUP BY source, hour_start
