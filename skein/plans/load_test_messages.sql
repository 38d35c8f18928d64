-- Per outbox topic, as many generated messages as distinct message ids wait for it:
-- keys 0..n-1, version-4-shaped UUID bodies from md5('0|topic|key'), the topic's newest created_at.
WITH o AS (SELECT topic, msg_id, max(created_at) AS created_at
           FROM outbox_messages GROUP BY topic, msg_id),
c AS (SELECT topic, count(*) AS n, max(created_at) AS created_at FROM o GROUP BY topic),
t AS (SELECT topic, n, created_at,
             coalesce(sum(n) OVER (ORDER BY topic NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_id
      FROM c),
g AS (SELECT t.topic, t.created_at, t.first_id, k.k
      FROM t, LATERAL (SELECT unnest(range(0, t.n)) AS k) AS k),
h AS (SELECT *, md5(concat_ws('|', '0', topic, CAST(k AS VARCHAR))) AS h FROM g)
SELECT CAST(first_id + k AS BIGINT) AS msg_id, topic, CAST(k AS INTEGER) AS "key",
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-4' || substr(h, 14, 3) || '-'
         || substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1)
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS body,
       created_at,
       unhex(right(printf('%016X', CAST(k AS BIGINT)), 8)) AS record_key,
       encode(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-4' || substr(h, 14, 3) || '-'
         || substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1)
         || substr(h, 18, 3) || '-' || substr(h, 21, 12)) AS record_value
FROM h
