-- Total market cap and coin count per snapshot day.
SELECT snapshot_date, CAST(SUM(market_cap) AS DECIMAL(30,2)) AS total_market_cap, COUNT(*) AS coins
FROM coin_daily
GROUP BY snapshot_date
