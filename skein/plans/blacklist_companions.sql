-- Words on lines with '3' or '5', and how much more often than chance they stand there.
WITH l AS (
  SELECT line_id, any_value(line) AS line FROM text_lines GROUP BY line_id
), a AS (SELECT list_distinct(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS words FROM l),
h AS (SELECT words, list_has_any(words, ['3', '5']) AS hit FROM a WHERE len(words) > 0),
s AS (SELECT count(*) FILTER (hit) / count(*) AS share FROM h),
w AS (SELECT unnest(words) AS word, hit FROM h)
SELECT word, count(*) AS n_lines, count(*) FILTER (hit) AS hit_lines,
       count(*) FILTER (hit) / count(*) / any_value(share) AS lift
FROM w, s WHERE word NOT IN ('3', '5') GROUP BY word HAVING count(*) FILTER (hit) > 0
