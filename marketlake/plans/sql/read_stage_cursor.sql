-- The four stage cursors by exact name.
SELECT pipeline_name, last_ingestion_id FROM stage_cursors
WHERE pipeline_name IN ('quality', 'bronze', 'silver', 'gold')
