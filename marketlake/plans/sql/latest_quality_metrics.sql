-- Counts of the newest quality metrics row (latest execution time, then larger from_id), zeros when empty.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY execution_timestamp DESC, from_id DESC) AS rn FROM quality_log
)
SELECT CAST(COALESCE((SELECT total_records FROM r WHERE rn = 1), 0) AS BIGINT) AS total_records,
       CAST(COALESCE((SELECT valid_records FROM r WHERE rn = 1), 0) AS BIGINT) AS valid_records,
       CAST(COALESCE((SELECT invalid_records FROM r WHERE rn = 1), 0) AS BIGINT) AS invalid_records
