-- Runs started but never ended, open more than 24 hours before 2025-03-01 00:00.
WITH e AS (SELECT DISTINCT * FROM run_events WHERE run_id IS NOT NULL),
starts AS (SELECT run_id, MIN(event_time) AS start_time FROM e WHERE event_type = 'start' GROUP BY run_id),
cand AS (
  SELECT run_id, start_time FROM run_log WHERE status = 'running'
  UNION ALL
  SELECT run_id, start_time FROM starts WHERE run_id NOT IN (SELECT run_id FROM run_log)
),
ended AS (SELECT DISTINCT run_id FROM e WHERE event_type IN ('success', 'failed'))
SELECT run_id, start_time,
  CAST((epoch_us(TIMESTAMP '2025-03-01 00:00:00') - epoch_us(start_time)) // 3600000000 AS BIGINT) AS hours_open
FROM cand
WHERE run_id NOT IN (SELECT run_id FROM ended)
  AND start_time < TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 24 HOUR
