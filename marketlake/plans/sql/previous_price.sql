-- Each snapshot with the coin's price at its previous observed snapshot.
SELECT coin_id, snapshot_date, current_price,
       lag(current_price) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS previous_price
FROM coin_daily
