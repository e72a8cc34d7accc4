-- Declared-constraint violations of the latest-state table, one row per rule.
WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE coin_id IS NULL) AS n_coin_id,
    COUNT(*) FILTER (WHERE symbol IS NULL) AS n_symbol,
    COUNT(*) FILTER (WHERE coin_name IS NULL) AS n_coin_name,
    COUNT(*) FILTER (WHERE current_price IS NULL) AS n_current_price,
    COUNT(*) FILTER (WHERE market_cap IS NULL) AS n_market_cap,
    COUNT(*) FILTER (WHERE market_cap_rank IS NULL) AS n_market_cap_rank,
    COUNT(*) FILTER (WHERE last_updated IS NULL) AS n_last_updated,
    COUNT(*) FILTER (WHERE ingestion_id IS NULL) AS n_ingestion_id,
    COUNT(*) FILTER (WHERE created_at IS NULL) AS n_created_at,
    COUNT(*) FILTER (WHERE updated_at IS NULL) AS n_updated_at,
    COUNT(*) FILTER (WHERE length(coin_id) > 100) AS l_coin_id,
    COUNT(*) FILTER (WHERE length(symbol) > 50) AS l_symbol,
    COUNT(*) FILTER (WHERE length(coin_name) > 200) AS l_coin_name,
    COUNT(*) FILTER (WHERE current_price <= 0) AS p_current_price,
    COUNT(*) FILTER (WHERE market_cap <= 0) AS p_market_cap,
    COUNT(*) FILTER (WHERE market_cap_rank <= 0) AS p_market_cap_rank
  FROM coin_latest
),
k AS (SELECT COALESCE(SUM(n - 1), 0) AS dup FROM (SELECT COUNT(*) AS n FROM coin_latest GROUP BY coin_id))
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'null:coin_id' AS rule, n_coin_id AS violations FROM c UNION ALL
  SELECT 'null:symbol', n_symbol FROM c UNION ALL
  SELECT 'null:coin_name', n_coin_name FROM c UNION ALL
  SELECT 'null:current_price', n_current_price FROM c UNION ALL
  SELECT 'null:market_cap', n_market_cap FROM c UNION ALL
  SELECT 'null:market_cap_rank', n_market_cap_rank FROM c UNION ALL
  SELECT 'null:last_updated', n_last_updated FROM c UNION ALL
  SELECT 'null:ingestion_id', n_ingestion_id FROM c UNION ALL
  SELECT 'null:created_at', n_created_at FROM c UNION ALL
  SELECT 'null:updated_at', n_updated_at FROM c UNION ALL
  SELECT 'too_long:coin_id', l_coin_id FROM c UNION ALL
  SELECT 'too_long:symbol', l_symbol FROM c UNION ALL
  SELECT 'too_long:coin_name', l_coin_name FROM c UNION ALL
  SELECT 'not_positive:current_price', p_current_price FROM c UNION ALL
  SELECT 'not_positive:market_cap', p_market_cap FROM c UNION ALL
  SELECT 'not_positive:market_cap_rank', p_market_cap_rank FROM c UNION ALL
  SELECT 'duplicate_key', dup FROM k
)
