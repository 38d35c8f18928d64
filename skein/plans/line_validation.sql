-- Label each line: null, empty, blank, oversized, late_client or ok.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
)
SELECT line_id, source, received_at, CAST(length(line) AS INTEGER) AS n_chars,
       CASE WHEN line IS NULL THEN 'null' WHEN line = '' THEN 'empty'
            WHEN rtrim(line, ' ') = '' THEN 'blank' WHEN length(line) > 10000 THEN 'oversized'
            WHEN sent_at < received_at - INTERVAL 60 SECOND THEN 'late_client' ELSE 'ok' END AS label
FROM l
