-- Trigger durations per query and hour: the exact values the percentile estimates are checked against.
WITH e AS (SELECT event_id, any_value(query_name) AS query_name, any_value(run_id) AS run_id,
                  any_value(event_type) AS event_type, any_value(logged_at) AS logged_at,
                  any_value(payload) AS payload
           FROM progress_events GROUP BY event_id), pr AS (SELECT event_id, query_name, run_id, logged_at,
                   CAST(payload::JSON->>'$.batchId' AS BIGINT) AS batch_id,
                   CAST(payload::JSON->>'$.timestamp' AS TIMESTAMPTZ) AS batch_ts,
                   CAST(payload::JSON->>'$.numInputRows' AS BIGINT) AS num_input_rows,
                   CAST(payload::JSON->>'$.inputRowsPerSecond' AS DOUBLE) AS input_rps,
                   CAST(payload::JSON->>'$.processedRowsPerSecond' AS DOUBLE) AS processed_rps,
                   CAST(payload::JSON->>'$.durationMs.triggerExecution' AS BIGINT) AS trigger_ms,
                   CAST(payload::JSON->>'$.durationMs.addBatch' AS BIGINT) AS add_batch_ms
            FROM e WHERE event_type = 'progress' AND json_valid(payload))
SELECT query_name, time_bucket(INTERVAL '3600 seconds', batch_ts) AS hour_start,
       list_sort(list(trigger_ms)) AS durations
FROM pr WHERE trigger_ms IS NOT NULL GROUP BY ALL
