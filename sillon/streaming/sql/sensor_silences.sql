-- Pauses of more than two hours between a region's readings, or since its last one.
WITH signs AS (
    SELECT DISTINCT lower(trim(region, ' ')) AS region_key, event_ts FROM sensor_readings WHERE region IS NOT NULL
)
SELECT region_key, event_ts AS silent_from,
       lead(event_ts) OVER (PARTITION BY region_key ORDER BY event_ts) AS silent_until
FROM signs
QUALIFY epoch_us(coalesce(silent_until, max(event_ts) OVER ())) - epoch_us(event_ts) > 7200000000
