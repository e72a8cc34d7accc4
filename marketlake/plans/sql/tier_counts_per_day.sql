-- Coins, summed cap and exact share of the day per snapshot day and cap tier.
WITH c AS (
  SELECT snapshot_date, market_cap,
    CASE WHEN market_cap_rank <= 10 THEN 'large' WHEN market_cap_rank <= 50 THEN 'mid' ELSE 'small' END AS tier
  FROM coin_daily
),
g AS (SELECT snapshot_date, tier, COUNT(*) AS coins, SUM(market_cap) AS cap FROM c GROUP BY 1, 2),
t AS (SELECT snapshot_date, SUM(cap) AS total FROM g GROUP BY 1),
u AS (
  SELECT g.*, t.total, CAST(abs(g.cap) * 100 AS HUGEINT) AS cu, CAST(abs(t.total) * 100 AS HUGEINT) AS tu
  FROM g JOIN t USING (snapshot_date)
),
r AS (SELECT *, CASE WHEN tu = 0 THEN NULL ELSE (2 * cu * 1000000 + tu) // (2 * tu) END AS units FROM u)
SELECT snapshot_date, tier AS market_cap_tier, CAST(coins AS BIGINT) AS coins, CAST(cap AS DECIMAL(30,2)) AS market_cap,
  CASE WHEN units IS NULL OR units >= 10000000000 THEN NULL ELSE CAST(
    CAST(sign(cap) * sign(total) * units AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4))
  END AS share_pct
FROM r
