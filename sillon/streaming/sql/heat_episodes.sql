-- uses: usable_readings
WITH hot AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY region_key ORDER BY event_ts)) AS pause
    FROM usable_readings WHERE temperature_air > 38 AND region_key IS NOT NULL
)
SELECT region_key, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS hot_readings,
       max(temperature_air) AS peak_temperature
FROM (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY region_key ORDER BY event_ts) AS episode
    FROM hot
)
GROUP BY region_key, episode
