-- Performers rows of the touched days plus each touched coin's next later snapshot.
WITH g AS (SELECT last_ingestion_id AS cur FROM stage_cursors WHERE pipeline_name = 'gold'),
d AS (SELECT DISTINCT snapshot_date FROM coin_daily, g WHERE last_ingestion_id > g.cur),
p AS (
  SELECT c.*, d.snapshot_date IS NOT NULL AS touched,
         lag(current_price) OVER (PARTITION BY coin_id ORDER BY c.snapshot_date) AS previous_price
  FROM coin_daily c LEFT JOIN d USING (snapshot_date)
),
q AS (SELECT *, COALESCE(lag(touched) OVER (PARTITION BY coin_id ORDER BY snapshot_date), false) AS prev_touched FROM p),
u AS (
  SELECT *, CAST(abs(current_price - previous_price) * 100000000 AS HUGEINT) AS du,
            CAST(abs(previous_price) * 100000000 AS HUGEINT) AS pu
  FROM q WHERE touched OR prev_touched
),
r AS (SELECT *, CASE WHEN pu = 0 THEN NULL ELSE (2 * du * 1000000 + pu) // (2 * pu) END AS units FROM u)
SELECT snapshot_date, coin_id, current_price, previous_price,
  CAST(current_price - previous_price AS DECIMAL(20,8)) AS price_change,
  CASE WHEN units IS NULL OR units >= 10000000000 THEN NULL ELSE CAST(
    CAST(sign(current_price - previous_price) * sign(previous_price) * units AS DECIMAL(18,0))
    * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END AS price_change_pct,
  CASE WHEN previous_price IS NULL THEN 'neutral' WHEN current_price > previous_price THEN 'gainer'
       WHEN current_price < previous_price THEN 'loser' ELSE 'neutral' END AS performance_label
FROM r
