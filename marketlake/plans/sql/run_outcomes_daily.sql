-- Runs per start day and status, summed duration and runs with an error.
SELECT start_date, status, CAST(COUNT(*) AS BIGINT) AS runs, CAST(SUM(duration_seconds) AS BIGINT) AS duration_seconds,
       CAST(COUNT(error_message) AS BIGINT) AS with_error
FROM run_log GROUP BY start_date, status
