-- Keys entered more than once. They conflict if more than one distinct content remains.
WITH farm AS (
    SELECT * EXCLUDE (id, created_at), count(*) AS n, min(id) AS lowest, max(id) AS highest
    FROM daily_farm_performance GROUP BY ALL
), market AS (
    SELECT * EXCLUDE (id, created_at), count(*) AS n, min(id) AS lowest, max(id) AS highest
    FROM daily_market_prices GROUP BY ALL
), contents(source_table, parcelle_id, region, culture, key_date, n, lowest, highest) AS (
    SELECT 'daily_farm_performance', parcelle_id, NULL, NULL, date_obs, n, lowest, highest FROM farm
    UNION ALL SELECT 'daily_market_prices', NULL, region, culture, date_prix, n, lowest, highest FROM market
)
SELECT source_table, parcelle_id, region, culture, key_date, sum(n)::BIGINT AS row_count,
       min(lowest) AS first_id, max(highest) AS last_id, count(*) > 1 AS conflicting
FROM contents GROUP BY ALL HAVING row_count > 1
