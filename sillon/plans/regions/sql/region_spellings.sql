-- Each spelling with its best match: an exact one first, then the lowest id.
WITH spellings AS (
    SELECT 'daily_farm_performance' AS source_table, region, count(*) AS row_count
    FROM daily_farm_performance GROUP BY 2
    UNION ALL SELECT 'daily_market_prices', region, count(*) FROM daily_market_prices GROUP BY 2
    UNION ALL SELECT 'sensor_readings', region, count(*) FROM sensor_readings GROUP BY 2
    UNION ALL SELECT 'field_events', region, count(*) FROM field_events GROUP BY 2
)
SELECT spellings.*, CASE WHEN region = nom_region THEN 'exact' WHEN id IS NULL THEN 'none' ELSE 'normalized' END
           AS match_kind,
       id AS region_id, nom_region
FROM spellings
LEFT JOIN regions ON strip_accents(lower(trim(region, ' '))) = strip_accents(lower(trim(nom_region, ' ')))
QUALIFY row_number() OVER (PARTITION BY source_table, region ORDER BY region <> nom_region, id) = 1
