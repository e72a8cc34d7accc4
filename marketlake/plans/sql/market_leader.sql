-- The rank-1 coin of each day (lowest coin_id on a tie) and its cap; nulls when the day has none.
WITH d AS (SELECT DISTINCT snapshot_date FROM coin_daily),
l AS (
  SELECT snapshot_date, arg_min(coin_id, coin_id) AS top_coin_id, arg_min(market_cap, coin_id) AS top_coin_market_cap
  FROM coin_daily WHERE market_cap_rank = 1 GROUP BY snapshot_date
)
SELECT d.snapshot_date, l.top_coin_id, l.top_coin_market_cap
FROM d LEFT JOIN l USING (snapshot_date)
