-- One row per message with its copies.
WITH o AS (SELECT msg_id, any_value(topic) AS topic, any_value("key") AS "key", any_value(body) AS body,
                  any_value(created_at) AS created_at, count(*) AS copies
           FROM outbox_messages GROUP BY msg_id) SELECT msg_id, topic, "key", body, created_at, copies FROM o
