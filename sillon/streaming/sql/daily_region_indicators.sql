-- The timed messages of both raw topics, resends counted once, summed per matched region and day.
-- uses: judged_messages, decoded_sensor_messages
WITH timed AS (
    SELECT *, if(regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'),
                 try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ), NULL) AS event_ts
    FROM judged_messages WHERE file_name IS NULL AND event_ts IS NOT NULL
), readings AS (
    SELECT d.* EXCLUDE (partition_id, record_offset, record_ts, event_time, ingested_at), event_ts,
           bool_or(reasons <> '') AS sensor_alert
    FROM decoded_sensor_messages d JOIN timed t USING (partition_id, record_offset)
    WHERE topic = 'sensor.raw' GROUP BY ALL
), typed_events AS (
    SELECT [if(json_type(doc, name) = 'VARCHAR', doc ->> name, NULL)
            FOR name IN ['region', 'event_id', 'parcelle_id', 'culture', 'stade_croissance', 'type_maladie',
                         'niveau_infestation', 'intervention_humaine']] AS texts,
           [if(json_type(doc, name) = 'BOOLEAN', doc ->> name, NULL)
            FOR name IN ['presence_maladie', 'irrigation_active']] AS flags,
           [try_cast(json_extract(doc, name)::VARCHAR AS DOUBLE)
            FOR name IN ['dose_irrigation_mm', 'engrais_applique_kg']] AS doses, event_ts, reasons
    FROM timed WHERE topic = 'field.raw'
), silver AS (
    SELECT region, event_ts, sensor_alert, temperature_air, humidite_sol FROM readings
    UNION ALL BY NAME
    SELECT texts[1] AS region, event_ts, bool_or(reasons <> '') AS field_alert, flags[1] = 'true' AS sick, doses[1] AS dose
    FROM typed_events GROUP BY texts, flags, doses, event_ts
), placed AS (
    SELECT *, (SELECT first(id ORDER BY nom_region <> region, id) FROM regions
               WHERE strip_accents(lower(trim(region, ' '))) = strip_accents(lower(trim(nom_region, ' ')))) AS region_id
    FROM silver
)
SELECT region_id, timezone('UTC', event_ts)::DATE AS event_date,
       count(sensor_alert) AS readings, count(*) FILTER (sensor_alert) AS sensor_alerts,
       avg(temperature_air) FILTER (isfinite(temperature_air)) AS mean_temperature,
       avg(humidite_sol) FILTER (isfinite(humidite_sol)) AS mean_soil_moisture,
       count(field_alert) AS events, count(*) FILTER (field_alert) AS field_alerts, count(*) FILTER (sick) AS sick_events,
       sum(dose) FILTER (isfinite(dose)) AS irrigation_mm
FROM placed GROUP BY ALL
