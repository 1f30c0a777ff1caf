-- Going through text takes each double as the decimal that it is written as.
SELECT sequence_no, event_ts, region, loss::DOUBLE AS evapotranspiration,
       if(loss < rain, 0, round((loss - rain) * 0.1, 2))::DOUBLE AS indice_stress_hydrique
FROM (
    SELECT *, try_cast(pluviometrie::VARCHAR AS DECIMAL(30, 18)) AS rain,
           round(try_cast(temperature_air::VARCHAR AS DECIMAL(30, 18)) * 0.1
                 + try_cast(rayonnement_solaire::VARCHAR AS DECIMAL(30, 18)) * 0.05, 2)::DECIMAL(15, 2) AS loss
    FROM sensor_readings
)
