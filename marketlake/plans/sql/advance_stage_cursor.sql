-- The cursor table after moving 'gold' forward (never back) to the newest snapshot id at 2025-03-01 00:00.
WITH n AS (SELECT MAX(last_ingestion_id) AS new_id FROM coin_daily),
x AS (
  SELECT c.*, (pipeline_name = 'gold' AND n.new_id IS NOT NULL
               AND (last_ingestion_id IS NULL OR last_ingestion_id < n.new_id)) AS moves, n.new_id
  FROM stage_cursors c, n
)
SELECT pipeline_name, CASE WHEN moves THEN new_id ELSE last_ingestion_id END AS last_ingestion_id,
       CASE WHEN moves THEN TIMESTAMP '2025-03-01 00:00:00' ELSE updated_at END AS updated_at
FROM x
