-- Each reading once, under its region key, with NaN and infinities as null.
SELECT DISTINCT sequence_no, event_ts, region, lower(region) AS region_key, is_anomaly,
       if(isfinite(temperature_air), temperature_air, NULL) AS temperature_air,
       if(isfinite(humidite_sol), humidite_sol, NULL) AS humidite_sol,
       if(isfinite(pluviometrie), pluviometrie, NULL) AS pluviometrie
FROM sensor_readings
