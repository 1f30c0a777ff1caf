-- uses: crop_facts, accented_names
SELECT region, culture, farm_rows, season_yield, coalesce(history_rows, 0) AS history_rows, history_yield,
       season_yield / history_yield AS yield_ratio
FROM (
    SELECT coalesce(accented, region) AS region, culture,
           count(*) AS farm_rows, avg(rendement_estime_kg_ha) AS season_yield
    FROM daily_farm_performance LEFT JOIN accented_names ON region = plain
    WHERE rendement_estime_kg_ha > 0 GROUP BY ALL
)
LEFT JOIN (
    SELECT region, culture, count(*) AS history_rows, avg(rendement_kg_ha) AS history_yield
    FROM crop_facts WHERE rendement_kg_ha > 0 GROUP BY ALL
) USING (region, culture)
