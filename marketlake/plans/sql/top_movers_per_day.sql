-- Five highest and five lowest exact percent changes per day, ties by coin_id.
WITH p AS (
  SELECT coin_id, snapshot_date, current_price,
         lag(current_price) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS previous_price
  FROM coin_daily
),
u AS (
  SELECT *, CAST(abs(current_price - previous_price) * 100000000 AS HUGEINT) AS du,
            CAST(abs(previous_price) * 100000000 AS HUGEINT) AS pu
  FROM p
),
r AS (SELECT *, CASE WHEN pu = 0 THEN NULL ELSE (2 * du * 1000000 + pu) // (2 * pu) END AS units FROM u),
c AS (
  SELECT snapshot_date, coin_id, CAST(CAST(sign(current_price - previous_price) * sign(previous_price) * units
         AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS price_change_pct
  FROM r WHERE units IS NOT NULL AND units < 10000000000
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct DESC, coin_id) AS up_place,
            row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct ASC, coin_id) AS down_place
  FROM c
)
SELECT snapshot_date, 'up' AS direction, CAST(up_place AS INT) AS place, coin_id, price_change_pct FROM o
WHERE up_place <= 5
UNION ALL
SELECT snapshot_date, 'down' AS direction, CAST(down_place AS INT) AS place, coin_id, price_change_pct FROM o
WHERE down_place <= 5
