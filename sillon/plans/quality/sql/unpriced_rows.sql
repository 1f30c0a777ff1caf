-- Farm rows without a market row of their region, crop and day.
SELECT id, parcelle_id, region, culture, date_obs, date_obs = DATE '2025-08-29' AS is_yesterday
FROM daily_farm_performance
ANTI JOIN (SELECT region, culture, date_prix AS date_obs FROM daily_market_prices) USING (region, culture, date_obs)
