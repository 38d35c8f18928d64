-- Watch-list problems: nulls, repeats, and variants by white space or case.
WITH e AS (SELECT word, count(*) AS entries,
                  lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS normal
           FROM watch_words WHERE word IS NOT NULL GROUP BY word),
v AS (SELECT normal, count(*) AS variants FROM e GROUP BY normal)
SELECT word, entries, normal, variants,
       CASE WHEN entries > 1 THEN 'repeated' WHEN variants > 1 THEN 'variant'
            WHEN normal = '' THEN 'blank' ELSE 'ok' END AS issue
FROM e JOIN v USING (normal)
UNION ALL
SELECT NULL, count(*), NULL, 0, 'null' FROM watch_words WHERE word IS NULL HAVING count(*) > 0
