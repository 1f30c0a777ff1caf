-- uses: usable_readings
SELECT region_key, timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour_start, count(*) AS readings,
       count(*) FILTER (is_anomaly) AS flagged_readings, avg(temperature_air) AS mean_temperature,
       max(temperature_air) AS max_temperature, min(humidite_sol) AS min_soil_moisture, avg(pluviometrie) AS mean_rain
FROM usable_readings GROUP BY ALL
