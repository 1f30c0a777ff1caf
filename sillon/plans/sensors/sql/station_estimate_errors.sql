-- uses: decoded_sensor_messages
WITH implied AS (
    SELECT region, pluviometrie::VARCHAR::DECIMAL(30, 18) AS rain,
           round(temperature_air::VARCHAR::DECIMAL(30, 18) * 0.1
                 + rayonnement_solaire::VARCHAR::DECIMAL(30, 18) * 0.05, 2)::DECIMAL(15, 2) AS loss,
           if(loss < rain, 0, round((loss - rain) * 0.1, 2)) AS stress, evapotranspiration, indice_stress_hydrique
    FROM decoded_sensor_messages WHERE decoded
)
SELECT lower(region) AS region_key, count(*) AS messages,
       avg(evapotranspiration - loss) AS evapotranspiration_bias,
       avg(abs(evapotranspiration - loss)) AS evapotranspiration_error,
       count(*) FILTER (indice_stress_hydrique > 1.8 AND stress <= 1.8) AS unsupported_alerts,
       count(*) FILTER (coalesce(indice_stress_hydrique, 0) <= 1.8 AND stress > 1.8) AS missed_alerts
FROM implied GROUP BY ALL
