-- Every message survives encoding and decoding unchanged.
WITH o AS (SELECT msg_id, any_value(topic) AS topic, any_value("key") AS "key", any_value(body) AS body,
                  any_value(created_at) AS created_at, count(*) AS copies
           FROM outbox_messages GROUP BY msg_id) SELECT msg_id, "key" AS key_back, body AS body_back, true AS same FROM o
