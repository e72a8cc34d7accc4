-- A running audit row for each started run missing from the run table (earliest start notice).
WITH e AS (SELECT DISTINCT * FROM run_events WHERE run_id IS NOT NULL AND event_type = 'start'),
f AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time, pipeline_name) AS rn FROM e)
SELECT run_id, pipeline_name, event_time AS start_time, 'running' AS status, event_time AS created_at,
       CAST(event_time AS DATE) AS start_date
FROM f WHERE rn = 1 AND run_id NOT IN (SELECT run_id FROM run_log)
