-- Payload texts that landed in two or more batches.
SELECT MIN(ingestion_id) AS first_ingestion_id, arg_min(batch_id, ingestion_id) AS first_batch_id,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches
FROM quote_log GROUP BY payload HAVING COUNT(DISTINCT batch_id) >= 2
