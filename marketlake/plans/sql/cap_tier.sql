-- Cap tier of each snapshot by rank (bounds 10 and 50).
SELECT coin_id, snapshot_date, market_cap_rank,
  CASE WHEN market_cap_rank <= 10 THEN 'large' WHEN market_cap_rank <= 50 THEN 'mid' ELSE 'small' END
    AS market_cap_tier
FROM coin_daily
