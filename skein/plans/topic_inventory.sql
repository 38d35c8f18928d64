-- Each topic with partitions holding records and partitions the broker lists.
WITH r AS (SELECT topic, list_sort(list(DISTINCT "partition")) AS rp FROM topic_records GROUP BY topic),
b AS (SELECT topic, list_sort(list(DISTINCT "partition")) AS bp FROM topic_partitions GROUP BY topic)
SELECT coalesce(r.topic, b.topic) AS topic, coalesce(rp, []::INTEGER[]) AS record_partitions,
       coalesce(bp, []::INTEGER[]) AS broker_partitions,
       list_sort(list_filter(coalesce(bp, []::INTEGER[]), lambda x: NOT list_contains(coalesce(rp, []::INTEGER[]), x))) AS empty_partitions
FROM r FULL JOIN b ON r.topic = b.topic
