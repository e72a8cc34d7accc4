-- Batches that landed more than six hours after their extraction.
WITH b AS (
  SELECT batch_id, COUNT(*) AS row_count, MAX(extraction_timestamp) AS extracted_at, MIN(created_at) AS landed_at
  FROM quote_log GROUP BY batch_id
)
SELECT batch_id, CAST(row_count AS BIGINT) AS row_count, extracted_at, landed_at,
  CAST((epoch_us(landed_at) - epoch_us(extracted_at)) // 1000000 AS BIGINT) AS delay_seconds,
  CAST(landed_at AS DATE) <> CAST(extracted_at AS DATE) AS changes_day
FROM b WHERE epoch_us(landed_at) - epoch_us(extracted_at) > CAST(21600000000 AS BIGINT)
