-- Tokens that equal no listed word, but do without case and outer punctuation.
WITH l AS (
  SELECT line_id, any_value(line) AS line FROM text_lines GROUP BY line_id
), t AS (SELECT unnest(CASE WHEN line IS NULL THEN []::VARCHAR[]
                     WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
c AS (SELECT word, count(*) AS total FROM t GROUP BY ALL),
f AS (
  SELECT word, total, lower(regexp_replace(word, '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g')) AS normal
  FROM c
), w AS (
  SELECT lower(regexp_replace(word, '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g')) AS normal,
         list_sort(list(DISTINCT word)) AS listed_words
  FROM watch_words WHERE word IS NOT NULL GROUP BY 1
)
SELECT word, normal, listed_words, total FROM f JOIN w USING (normal)
WHERE normal <> '' AND word NOT IN (SELECT word FROM watch_words WHERE word IS NOT NULL)
