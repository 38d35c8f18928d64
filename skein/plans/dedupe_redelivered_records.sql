-- One row per position with its number of deliveries.
SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType",
       any_value(headers) AS headers, count(*) AS copies
FROM topic_records GROUP BY topic, "partition", "offset"
