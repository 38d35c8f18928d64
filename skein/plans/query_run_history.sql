-- One row per run: start, end, batches, idle events and failure.
WITH e AS (SELECT event_id, any_value(query_name) AS query_name, any_value(run_id) AS run_id,
                  any_value(event_type) AS event_type, any_value(logged_at) AS logged_at,
                  any_value(payload) AS payload
           FROM progress_events GROUP BY event_id), x AS (
  SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload::JSON->>'$.batchId' AS BIGINT) END AS b,
         CASE WHEN json_valid(payload) THEN payload::JSON->>'$.exception' END AS exc
  FROM e)
SELECT query_name, run_id,
       min(logged_at) FILTER (WHERE event_type = 'started') AS started_at,
       max(logged_at) FILTER (WHERE event_type = 'terminated') AS ended_at,
       count(*) FILTER (WHERE event_type = 'progress') AS n_progress,
       count(*) FILTER (WHERE event_type = 'idle') AS n_idle,
       min(b) FILTER (WHERE event_type = 'progress') AS first_batch,
       max(b) FILTER (WHERE event_type = 'progress') AS last_batch,
       coalesce(bool_or(exc IS NOT NULL) FILTER (WHERE event_type = 'terminated'), false) AS failed
FROM x GROUP BY query_name, run_id
