-- Closing values of runs whose latest end notice is a failure: zero counts become null, task-tagged message.
WITH e AS (SELECT DISTINCT * FROM run_events WHERE run_id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time, pipeline_name) AS rn
      FROM e WHERE event_type = 'start'),
runs AS (
  SELECT run_id, start_time FROM run_log
  UNION ALL
  SELECT run_id, event_time FROM f WHERE rn = 1 AND run_id NOT IN (SELECT run_id FROM run_log)
),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_type DESC,
                               task_id DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM e WHERE event_type IN ('success', 'failed')
),
m AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY execution_timestamp DESC, from_id DESC) AS rn
  FROM quality_log WHERE run_id IS NOT NULL
),
c AS (
  SELECT r.run_id, x.event_time AS end_time, x.event_type AS status, x.task_id, x.error_message AS notice_error,
         epoch_us(x.event_time) - epoch_us(r.start_time) AS us,
         COALESCE(m.total_records, 0) AS t, COALESCE(m.valid_records, 0) AS v, COALESCE(m.invalid_records, 0) AS i
  FROM runs r JOIN ends x ON x.run_id = r.run_id AND x.rn = 1
  LEFT JOIN m ON m.run_id = r.run_id AND m.rn = 1
)
SELECT run_id, end_time, CAST(CASE WHEN us >= 0 THEN (us + 500000) // 1000000 ELSE -((-us + 500000) // 1000000) END AS INT) AS duration_seconds,
  CAST(NULLIF(t, 0) AS BIGINT) AS records_extracted, CAST(NULLIF(v, 0) AS BIGINT) AS records_valid,
  CAST(NULLIF(i, 0) AS BIGINT) AS records_invalid, status,
  '[task: ' || COALESCE(task_id, 'null') || '] ' || COALESCE(notice_error, 'Unknown error') AS error_message
FROM c WHERE status = 'failed'
