-- Per hour, words whose share of all tokens at least doubled against the hour before.
WITH l AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), t AS (SELECT time_bucket(INTERVAL '1 hour', received_at) AS h, unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT h, word, count(*) AS total FROM t GROUP BY ALL),
n AS (SELECT h, count(*) AS n FROM t GROUP BY ALL)
SELECT c.h AS hour_start, c.word, c.total, coalesce(p.total, 0) AS previous_total,
       c.total / a.n AS share, coalesce(p.total, 0) / b.n AS previous_share
FROM c JOIN n a ON a.h = c.h
JOIN n b ON b.h = c.h - INTERVAL '1 hour'
LEFT JOIN c p ON p.h = b.h AND p.word = c.word
WHERE c.total >= 5 AND c.total::HUGEINT * b.n >= 2 * coalesce(p.total, 0)::HUGEINT * a.n
