-- Messages as record bytes: int key big-endian, body UTF-8.
WITH o AS (SELECT msg_id, any_value(topic) AS topic, any_value("key") AS "key", any_value(body) AS body,
                  any_value(created_at) AS created_at, count(*) AS copies
           FROM outbox_messages GROUP BY msg_id)
SELECT msg_id, topic,
       CASE WHEN "key" IS NOT NULL THEN unhex(right(printf('%016X', CAST("key" AS BIGINT)), 8)) END AS "key",
       encode(body) AS value
FROM o
