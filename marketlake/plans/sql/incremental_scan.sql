-- Landing rows strictly above the last id landed before 2025-02-01.
WITH c AS (SELECT MAX(ingestion_id) AS cur FROM quote_log WHERE created_at < TIMESTAMP '2025-02-01 00:00:00')
SELECT ingestion_id, batch_id, payload FROM quote_log, c WHERE ingestion_id > c.cur
