-- The messages of the two raw topics and of the field logs, each with its verdict and labels.
-- uses: parsed_records, log_lines
WITH messages AS (
    SELECT * FROM parsed_records WHERE topic IN ('sensor.raw', 'field.raw')
    UNION ALL BY NAME
    SELECT 'field.raw' AS topic, file_name, line_no, line_text AS payload, try_cast(line_text AS JSON) AS doc
    FROM log_lines WHERE accepted
), typed AS (
    SELECT *,
           doc IS NOT NULL AND if(topic = 'sensor.raw',
               json_type(doc, ['temperature_air', 'humidite_sol', 'indice_stress_hydrique', 'ph_sol'])
                   <@ ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
               json_type(doc, ['dose_irrigation_mm', 'engrais_applique_kg']) <@ ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']
               AND json_type(doc, ['presence_maladie', 'irrigation_active']) <@ ['BOOLEAN', 'NULL']
               AND json_type(doc, ['niveau_infestation', 'intervention_humaine', 'stade_croissance'])
                   <@ ['VARCHAR', 'NULL']
           ) AS accepted,
           (doc ->> 'presence_maladie') = 'true' AS sick,
           coalesce(doc ->> 'intervention_humaine', '') AS action
    FROM messages
)
SELECT * EXCLUDE (sick, action),
       CASE WHEN NOT accepted THEN ''
            WHEN topic = 'sensor.raw' THEN concat_ws(',',
                if(try_cast(doc ->> 'temperature_air' AS DOUBLE) > 38, 'temperature_air_gt_38', NULL),
                if(try_cast(doc ->> 'humidite_sol' AS DOUBLE) < 20, 'humidite_sol_lt_20', NULL),
                if(try_cast(doc ->> 'indice_stress_hydrique' AS DOUBLE) > 1.8, 'indice_stress_hydrique_gt_1_8', NULL),
                if(try_cast(doc ->> 'ph_sol' AS DOUBLE) NOT BETWEEN 5.5 AND 7.8, 'ph_sol_out_of_range', NULL))
            ELSE concat_ws(',',
                if(sick AND (doc ->> 'niveau_infestation') = 'fort', 'maladie_forte', NULL),
                if(sick AND action = '', 'maladie_sans_intervention', NULL),
                if(sick AND action = 'aucune', 'maladie_non_traitee', NULL),
                if(try_cast(doc ->> 'dose_irrigation_mm' AS DOUBLE) > 25, 'sur_irrigation', NULL),
                if(try_cast(doc ->> 'engrais_applique_kg' AS DOUBLE) > 22, 'sur_dose_engrais', NULL),
                if((doc ->> 'stade_croissance') IN ('semis', 'croissance')
                   AND (doc ->> 'irrigation_active') IS DISTINCT FROM 'true', 'stress_hydrique_potentiel', NULL))
       END AS reasons
FROM typed
