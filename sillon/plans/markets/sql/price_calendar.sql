-- Every market and day of the season, with the latest price so far.
WITH days AS (
    SELECT region, culture, date_prix, count(*) AS n,
           arg_max(prix_kg_fcfa, id) FILTER (prix_kg_fcfa IS NOT NULL) AS price
    FROM daily_market_prices GROUP BY ALL
), calendar AS (
    SELECT DISTINCT region, culture, DATE '2025-07-01' + i::INTEGER AS date_prix FROM days, range(60) AS offsets(i)
)
SELECT c.*, coalesce(d.n, 0) AS quote_rows, p.price AS prix_kg_fcfa, p.date_prix AS price_date
FROM calendar c
LEFT JOIN days d USING (region, culture, date_prix)
ASOF LEFT JOIN (SELECT * FROM days WHERE price IS NOT NULL) p
  ON p.region = c.region AND p.culture = c.culture AND c.date_prix >= p.date_prix
