-- The whole run table after applying start and end notices.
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
),
opened AS (
  SELECT run_id, pipeline_name, event_time AS start_time, CAST(NULL AS TIMESTAMP) AS end_time,
         CAST(NULL AS INT) AS duration_seconds, CAST(NULL AS BIGINT) AS records_extracted,
         CAST(NULL AS BIGINT) AS records_valid, CAST(NULL AS BIGINT) AS records_invalid, 'running' AS status,
         CAST(NULL AS VARCHAR) AS error_message, event_time AS created_at, CAST(event_time AS DATE) AS start_date
  FROM f WHERE rn = 1 AND run_id NOT IN (SELECT run_id FROM run_log)
),
allruns AS (SELECT * FROM run_log UNION ALL SELECT * FROM opened)
SELECT a.run_id, a.pipeline_name, a.start_time,
  CASE WHEN c.run_id IS NULL THEN a.end_time ELSE c.end_time END AS end_time,
  CASE WHEN c.run_id IS NULL THEN a.duration_seconds ELSE
    CAST(CASE WHEN c.us >= 0 THEN (c.us + 500000) // 1000000 ELSE -((-c.us + 500000) // 1000000) END AS INT)
  END AS duration_seconds,
  CASE WHEN c.run_id IS NULL THEN a.records_extracted WHEN c.status = 'failed' THEN CAST(NULLIF(c.t, 0) AS BIGINT)
       ELSE CAST(c.t AS BIGINT) END AS records_extracted,
  CASE WHEN c.run_id IS NULL THEN a.records_valid WHEN c.status = 'failed' THEN CAST(NULLIF(c.v, 0) AS BIGINT)
       ELSE CAST(c.v AS BIGINT) END AS records_valid,
  CASE WHEN c.run_id IS NULL THEN a.records_invalid WHEN c.status = 'failed' THEN CAST(NULLIF(c.i, 0) AS BIGINT)
       ELSE CAST(c.i AS BIGINT) END AS records_invalid,
  CASE WHEN c.run_id IS NULL THEN a.status ELSE c.status END AS status,
  CASE WHEN c.status = 'failed'
       THEN '[task: ' || COALESCE(c.task_id, 'null') || '] ' || COALESCE(c.notice_error, 'Unknown error')
       ELSE a.error_message END AS error_message,
  a.created_at, a.start_date
FROM allruns a LEFT JOIN c USING (run_id)
