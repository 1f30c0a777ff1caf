-- Readings as they come back from the raw topic, less their ingestion time.
SELECT 'sensor.raw' AS topic, sequence_no,
       strftime(timezone('UTC', event_ts), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_time, region,
       if(isfinite(temperature_air), temperature_air, NULL) AS temperature_air,
       if(isfinite(humidite_air), humidite_air, NULL) AS humidite_air,
       if(isfinite(vitesse_vent), vitesse_vent, NULL) AS vitesse_vent,
       if(isfinite(rayonnement_solaire), rayonnement_solaire, NULL) AS rayonnement_solaire,
       if(isfinite(pluviometrie), pluviometrie, NULL) AS pluviometrie,
       if(isfinite(humidite_sol), humidite_sol, NULL) AS humidite_sol,
       if(isfinite(ph_sol), ph_sol, NULL) AS ph_sol,
       if(isfinite(azote), azote, NULL) AS azote,
       if(isfinite(phosphore), phosphore, NULL) AS phosphore,
       if(isfinite(potassium), potassium, NULL) AS potassium,
       if(isfinite(carbone_organique), carbone_organique, NULL) AS carbone_organique,
       if(isfinite(temperature_sol), temperature_sol, NULL) AS temperature_sol,
       is_anomaly, if(anomaly_types IS NULL, NULL, coalesce(array_to_string(anomaly_types, ','), '')) AS anomaly_types
FROM sensor_readings
