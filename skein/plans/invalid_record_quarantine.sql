-- Every record with the first rule it fails, or ok.
WITH p AS (
  SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
         any_value("timestamp") AS "timestamp", count(*) AS copies
  FROM topic_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", "offset",
       CASE WHEN topic IN ('sensor-readings', 'payments') AND "key" IS NULL THEN 'key_missing'
            WHEN topic = 'payments' AND coalesce(octet_length("key") <> 4, true) THEN 'key_not_int'
            WHEN topic IN ('sensor-readings', 'chat-lines') AND "key" IS NOT NULL
                 AND try(decode("key")) IS NULL THEN 'key_not_text'
            WHEN value IS NOT NULL AND try(decode(value)) IS NULL THEN 'value_not_text'
            ELSE 'ok' END AS reason
FROM p
