-- Occurrences of the words '3' and '5'; a line delivered again counts once.
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines),
words AS (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
SELECT word, count(*) AS total FROM words WHERE word IN ('3', '5') GROUP BY word
