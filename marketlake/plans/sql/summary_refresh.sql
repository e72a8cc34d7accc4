-- Summary rows of every day with a snapshot whose last id is above the gold cursor, each day in full.
WITH g AS (SELECT last_ingestion_id AS cur FROM stage_cursors WHERE pipeline_name = 'gold'),
d AS (SELECT DISTINCT snapshot_date FROM coin_daily, g WHERE last_ingestion_id > g.cur),
s AS (SELECT c.* FROM coin_daily c JOIN d USING (snapshot_date)),
m AS (
  SELECT snapshot_date, COUNT(*) AS n, SUM(market_cap) AS cap, CAST(SUM(current_price) * 100000000 AS HUGEINT) AS su,
         MAX(current_price) AS hi, MIN(current_price) AS lo
  FROM s GROUP BY snapshot_date
),
l AS (
  SELECT snapshot_date, arg_min(coin_id, coin_id) AS top_coin_id, arg_min(market_cap, coin_id) AS top_cap
  FROM s WHERE market_cap_rank = 1 GROUP BY snapshot_date
)
SELECT m.snapshot_date, CAST(m.n AS BIGINT) AS total_coins, CAST(m.cap AS DECIMAL(30,2)) AS total_market_cap,
  CAST(CAST(sign(su) * ((2 * abs(su) + m.n) // (2 * m.n)) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8))
       AS DECIMAL(20,8)) AS avg_price,
  m.hi AS highest_price, m.lo AS lowest_price, l.top_coin_id, CAST(l.top_cap AS DECIMAL(30,2)) AS top_coin_market_cap
FROM m LEFT JOIN l USING (snapshot_date)
