-- Dominance rows of every touched day, totals over all of the day's coins.
WITH g AS (SELECT last_ingestion_id AS cur FROM stage_cursors WHERE pipeline_name = 'gold'),
d AS (SELECT DISTINCT snapshot_date FROM coin_daily, g WHERE last_ingestion_id > g.cur),
s AS (SELECT c.* FROM coin_daily c JOIN d USING (snapshot_date)),
t AS (SELECT snapshot_date, SUM(market_cap) AS total FROM s GROUP BY snapshot_date),
u AS (
  SELECT s.*, t.total, CAST(abs(s.market_cap) * 100 AS HUGEINT) AS cu, CAST(abs(t.total) * 100 AS HUGEINT) AS tu
  FROM s JOIN t USING (snapshot_date)
),
r AS (SELECT *, CASE WHEN tu = 0 THEN NULL ELSE (2 * cu * 1000000 + tu) // (2 * tu) END AS units FROM u)
SELECT snapshot_date, coin_id, market_cap, CAST(total AS DECIMAL(30,2)) AS total_market_cap,
  CASE WHEN units IS NULL OR units >= 10000000000 THEN NULL ELSE CAST(
    CAST(sign(market_cap) * sign(total) * units AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4))
  END AS dominance_pct,
  market_cap_rank,
  CASE WHEN market_cap_rank <= 10 THEN 'large' WHEN market_cap_rank <= 50 THEN 'mid' ELSE 'small' END
    AS market_cap_tier
FROM r
