-- Per day: coins with a share, exact sum of shares, and whether it is 100 within rounding.
WITH t AS (SELECT snapshot_date, SUM(market_cap) AS total FROM coin_daily GROUP BY snapshot_date),
u AS (
  SELECT c.snapshot_date, c.market_cap, t.total, CAST(abs(c.market_cap) * 100 AS HUGEINT) AS cu,
         CAST(abs(t.total) * 100 AS HUGEINT) AS tu
  FROM coin_daily c JOIN t USING (snapshot_date)
),
r AS (SELECT *, CASE WHEN tu = 0 THEN NULL ELSE (2 * cu * 1000000 + tu) // (2 * tu) END AS units FROM u),
d AS (
  SELECT snapshot_date, CASE WHEN units IS NULL OR units >= 10000000000 THEN NULL ELSE CAST(
    CAST(sign(market_cap) * sign(total) * units AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4))
  END AS pct FROM r
),
a AS (SELECT snapshot_date, COUNT(pct) AS coins, CAST(SUM(pct) AS DECIMAL(38,4)) AS dominance_sum FROM d GROUP BY 1)
SELECT snapshot_date, CAST(coins AS BIGINT) AS coins, dominance_sum,
       abs(dominance_sum - 100) <= CAST(coins AS DECIMAL(20,0)) * CAST(0.00005 AS DECIMAL(10,5)) AS within_rounding
FROM a
