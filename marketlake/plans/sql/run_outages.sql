WITH notices AS (
    SELECT DISTINCT * FROM run_events WHERE run_id IS NOT NULL
), runs AS (
    SELECT run_id, start_time, status FROM run_log
    UNION ALL
    SELECT run_id, MIN(event_time), 'running' FROM notices
    WHERE event_type = 'start' AND run_id NOT IN (SELECT run_id FROM run_log) GROUP BY run_id
), ended AS (
    SELECT run_id, ARG_MAX(event_type, (event_time, event_type)) AS outcome
    FROM notices WHERE event_type IN ('success', 'failed') GROUP BY run_id
), slotted AS (
    SELECT TIME_BUCKET(INTERVAL 6 HOURS, start_time) AS slot, COALESCE(outcome, status) = 'success' AS good
    FROM runs LEFT JOIN ended USING (run_id)
), calendar AS (
    SELECT UNNEST(GENERATE_SERIES((SELECT MIN(slot) FROM slotted), (SELECT MAX(slot) FROM slotted), INTERVAL 6 HOURS)) AS slot
), slots AS (
    SELECT c.slot, COUNT(s.slot) AS runs, COALESCE(BOOL_OR(s.good), FALSE) AS served
    FROM calendar c LEFT JOIN slotted s USING (slot) GROUP BY c.slot
), stretches AS (
    SELECT *, SUM(served::INT) OVER (ORDER BY slot) AS stretch FROM slots
)
SELECT MIN(slot) AS outage_start, COUNT(*) AS slots, CAST(SUM(runs) AS BIGINT) AS runs,
       COUNT(*) FILTER (runs = 0) AS slots_without_run
FROM stretches WHERE NOT served GROUP BY stretch
