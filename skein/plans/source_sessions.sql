-- Sessions of each relay: runs of lines less than five minutes apart.
WITH l AS (
  SELECT line_id, any_value(source) AS source, any_value(received_at) AS received_at,
         any_value(sent_at) AS sent_at, any_value(line) AS line
  FROM text_lines GROUP BY line_id
), g AS (
  SELECT source, received_at,
         CASE WHEN lag(received_at) OVER (PARTITION BY source ORDER BY received_at) IS NULL
                OR received_at - lag(received_at) OVER (PARTITION BY source ORDER BY received_at)
                   >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM l),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY source ORDER BY received_at
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT source, min(received_at) AS session_start, max(received_at) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS n_lines
FROM s GROUP BY source, sid
