-- uses: usable_readings
WITH trials AS (
    SELECT *, 'temperature_air' AS measure, temperature_air > threshold AS fires
    FROM usable_readings, unnest([36, 38, 40, 42, 44]) AS t(threshold)
    UNION ALL
    SELECT *, 'humidite_sol', humidite_sol < threshold
    FROM usable_readings, unnest([10, 15, 20, 25, 30]) AS t(threshold)
)
SELECT region_key, measure, threshold, count(fires) AS readings, count(*) FILTER (fires) AS alerts,
       count(*) FILTER (fires AND is_anomaly) AS confirmed_alerts,
       count(DISTINCT timezone('UTC', event_ts)::DATE) FILTER (fires) AS alert_days
FROM trials WHERE region_key IS NOT NULL GROUP BY ALL
