-- The JSON text of a member casts to a number only if it is one: a string keeps its quotes.
-- uses: parsed_records
SELECT partition_id, record_offset, record_ts, doc IS NOT NULL AS decoded,
       if(json_type(doc, 'sequence') LIKE '%INT', try_cast(doc ->> 'sequence' AS BIGINT), NULL) AS sequence_no,
       if(json_type(doc, 'region') = 'VARCHAR', doc ->> 'region', NULL) AS region,
       if(json_type(doc, 'timestamp') = 'VARCHAR', doc ->> 'timestamp', NULL) AS event_time,
       if(json_type(doc, 'ingested_at') = 'VARCHAR', doc ->> 'ingested_at', NULL) AS ingested_at,
       try_cast((doc -> 'temperature_air')::VARCHAR AS DOUBLE) AS temperature_air,
       try_cast((doc -> 'humidite_air')::VARCHAR AS DOUBLE) AS humidite_air,
       try_cast((doc -> 'vitesse_vent')::VARCHAR AS DOUBLE) AS vitesse_vent,
       try_cast((doc -> 'rayonnement_solaire')::VARCHAR AS DOUBLE) AS rayonnement_solaire,
       try_cast((doc -> 'pluviometrie')::VARCHAR AS DOUBLE) AS pluviometrie,
       try_cast((doc -> 'humidite_sol')::VARCHAR AS DOUBLE) AS humidite_sol,
       try_cast((doc -> 'ph_sol')::VARCHAR AS DOUBLE) AS ph_sol,
       try_cast((doc -> 'azote')::VARCHAR AS DOUBLE) AS azote,
       try_cast((doc -> 'phosphore')::VARCHAR AS DOUBLE) AS phosphore,
       try_cast((doc -> 'potassium')::VARCHAR AS DOUBLE) AS potassium,
       try_cast((doc -> 'carbone_organique')::VARCHAR AS DOUBLE) AS carbone_organique,
       try_cast((doc -> 'temperature_sol')::VARCHAR AS DOUBLE) AS temperature_sol,
       try_cast((doc -> 'evapotranspiration')::VARCHAR AS DOUBLE) AS evapotranspiration,
       try_cast((doc -> 'indice_stress_hydrique')::VARCHAR AS DOUBLE) AS indice_stress_hydrique,
       if(json_type(doc, 'is_anomaly') = 'BOOLEAN', (doc ->> 'is_anomaly') = 'true', NULL) AS is_anomaly,
       if(json_type(doc, 'anomaly_types') = 'ARRAY' AND json_type(doc, '$.anomaly_types[*]') <@ ['VARCHAR', 'NULL'],
          coalesce(array_to_string(doc ->> '$.anomaly_types[*]', ','), ''), NULL) AS anomaly_types
FROM parsed_records WHERE topic = 'sensor.raw'
