-- uses: water_stress
SELECT sequence_no, event_ts, r.region,
       concat_ws(',',
           if(isfinite(temperature_air) AND temperature_air > 38, 'temperature_air_gt_38', NULL),
           if(isfinite(humidite_sol) AND humidite_sol < 20, 'humidite_sol_lt_20', NULL),
           if(indice_stress_hydrique > 1.8, 'indice_stress_hydrique_gt_1_8', NULL),
           if(isfinite(ph_sol) AND ph_sol NOT BETWEEN 5.5 AND 7.8, 'ph_sol_out_of_range', NULL)) AS reasons
FROM sensor_readings r JOIN (SELECT DISTINCT * FROM water_stress) USING (sequence_no, event_ts)
