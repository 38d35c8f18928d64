-- Per group: partitions to assign and their start offsets, as JSON.
WITH gt AS (SELECT DISTINCT group_id, topic FROM offset_commits),
c AS (SELECT group_id, topic, "partition", max(until_offset) AS committed FROM offset_commits GROUP BY ALL),
p AS (
  SELECT gt.group_id, t.topic, t."partition" AS part,
         CASE WHEN c.committed BETWEEN t.log_start_offset AND t.log_end_offset
              THEN c.committed ELSE t.log_start_offset END AS start
  FROM gt JOIN topic_partitions t USING (topic)
  LEFT JOIN c ON c.group_id = gt.group_id AND c.topic = t.topic AND c."partition" = t."partition"
), per_topic AS (
  SELECT group_id, topic, string_agg(part::VARCHAR, ',' ORDER BY part) AS ids,
         string_agg('"' || part || '":' || start, ',' ORDER BY part) AS starts
  FROM p GROUP BY ALL
), per_group AS (
  SELECT group_id, string_agg('"' || topic || '":[' || ids || ']', ',' ORDER BY topic) AS a,
         string_agg('"' || topic || '":{' || starts || '}', ',' ORDER BY topic) AS s
  FROM per_topic GROUP BY ALL
)
SELECT g.group_id, '{' || coalesce(a, '') || '}' AS assign, '{' || coalesce(s, '') || '}' AS starting_offsets
FROM (SELECT DISTINCT group_id FROM offset_commits) g LEFT JOIN per_group USING (group_id)
