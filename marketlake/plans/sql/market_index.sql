WITH dates AS (
    SELECT snapshot_date, LAG(snapshot_date) OVER (ORDER BY snapshot_date) AS before
    FROM (SELECT DISTINCT snapshot_date FROM coin_daily)
), growths AS (
    SELECT d.snapshot_date, COUNT(p.coin_id) AS coins,
           SUM(CAST(p.market_cap AS DOUBLE) * CAST(c.current_price AS DOUBLE) / CAST(p.current_price AS DOUBLE))
               / SUM(CAST(p.market_cap AS DOUBLE)) AS growth
    FROM dates d
    JOIN coin_daily c USING (snapshot_date)
    LEFT JOIN coin_daily p ON p.coin_id = c.coin_id AND p.snapshot_date = d.before
                          AND p.current_price > 0 AND p.market_cap > 0
    GROUP BY d.snapshot_date
)
SELECT snapshot_date, coins, growth,
       100 * PRODUCT(COALESCE(growth, 1)) OVER (ORDER BY snapshot_date) AS index_value
FROM growths
