WITH days AS (
    SELECT snapshot_date, SUM(market_cap) AS total,
           ARG_MIN(coin_id, coin_id) FILTER (market_cap_rank = 1) AS leader_coin_id,
           ARG_MIN(market_cap, coin_id) FILTER (market_cap_rank = 1) AS cap
    FROM coin_daily GROUP BY snapshot_date
), shares AS (
    SELECT snapshot_date, leader_coin_id,
           CAST(ROUND(CAST(cap AS DOUBLE) * 100 / NULLIF(total, 0), 4) AS DECIMAL(10, 4)) AS leader_dominance_pct
    FROM days
)
SELECT *, CAST(leader_dominance_pct - LAST_VALUE(leader_dominance_pct IGNORE NULLS) OVER (
               ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DECIMAL(10, 4)) AS change_points
FROM shares
