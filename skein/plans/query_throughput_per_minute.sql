-- Batches and input rows per query and minute of batch time.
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
            FROM e WHERE event_type = 'progress' AND json_valid(payload)), r AS (
  SELECT *, row_number() OVER (PARTITION BY query_name, batch_id ORDER BY logged_at DESC, event_id DESC) AS rn
  FROM pr WHERE batch_id IS NOT NULL)
SELECT query_name, time_bucket(INTERVAL '60 seconds', batch_ts) AS minute_start, count(*) AS batches,
       CAST(coalesce(sum(num_input_rows), 0) AS BIGINT) AS input_rows,
       count(*) FILTER (WHERE num_input_rows IS NULL) AS rows_missing
FROM r WHERE rn = 1 GROUP BY ALL
