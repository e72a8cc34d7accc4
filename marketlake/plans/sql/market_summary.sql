-- Daily summary: coins, total cap, exact mean price rounded half away from zero, high, low, rank-1 coin.
WITH m AS (
  SELECT snapshot_date, COUNT(*) AS n, SUM(market_cap) AS cap, SUM(current_price) AS psum,
         MAX(current_price) AS hi, MIN(current_price) AS lo
  FROM coin_daily GROUP BY snapshot_date
),
l AS (
  SELECT snapshot_date, arg_min(coin_id, coin_id) AS top_coin_id, arg_min(market_cap, coin_id) AS top_cap
  FROM coin_daily WHERE market_cap_rank = 1 GROUP BY snapshot_date
),
u AS (SELECT *, CAST(psum * 100000000 AS HUGEINT) AS su FROM m)
SELECT u.snapshot_date, CAST(u.n AS BIGINT) AS total_coins, CAST(u.cap AS DECIMAL(30,2)) AS total_market_cap,
  CAST(CAST(sign(su) * ((2 * abs(su) + u.n) // (2 * u.n)) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8))
       AS DECIMAL(20,8)) AS avg_price,
  u.hi AS highest_price, u.lo AS lowest_price, l.top_coin_id, CAST(l.top_cap AS DECIMAL(30,2)) AS top_coin_market_cap
FROM u LEFT JOIN l USING (snapshot_date)
