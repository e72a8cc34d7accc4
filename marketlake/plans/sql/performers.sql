-- The performers report: previous price, change, exact percent change and movement label of every snapshot.
WITH p AS (
  SELECT *, lag(current_price) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS previous_price
  FROM coin_daily
),
u AS (
  SELECT *, CAST(abs(current_price - previous_price) * 100000000 AS HUGEINT) AS du,
            CAST(abs(previous_price) * 100000000 AS HUGEINT) AS pu
  FROM p
),
r AS (
  SELECT *, CASE WHEN pu = 0 THEN NULL ELSE (2 * du * 1000000 + pu) // (2 * pu) END AS units FROM u
)
SELECT snapshot_date, coin_id, symbol, coin_name, current_price, previous_price,
  CAST(current_price - previous_price AS DECIMAL(20,8)) AS price_change,
  CASE WHEN units IS NULL OR units >= 10000000000 THEN NULL ELSE CAST(
    CAST(sign(current_price - previous_price) * sign(previous_price) * units AS DECIMAL(18,0))
    * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END AS price_change_pct,
  market_cap_rank,
  CASE WHEN previous_price IS NULL THEN 'neutral' WHEN current_price > previous_price THEN 'gainer'
       WHEN current_price < previous_price THEN 'loser' ELSE 'neutral' END AS performance_label
FROM r
