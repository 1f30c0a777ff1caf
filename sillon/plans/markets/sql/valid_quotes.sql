-- Per market and day, the latest entry with a positive price.
SELECT * FROM daily_market_prices WHERE prix_kg_fcfa > 0
QUALIFY id = max(id) OVER (PARTITION BY region, culture, date_prix)
