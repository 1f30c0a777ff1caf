-- One row per usable climate response and region.
-- uses: accented_names
WITH objects AS (
    SELECT response_id, fetched_at, try_cast(body AS JSON) AS doc FROM climate_responses
), entries AS (
    SELECT response_id, fetched_at, entry.key AS name, entry.value AS m
    FROM objects, json_each(doc) AS entry
    WHERE json_type(doc) = 'OBJECT'
    QUALIFY bool_and(entry.type = 'OBJECT') OVER (PARTITION BY response_id)
)
SELECT response_id, fetched_at, coalesce(accented, name) AS region,
       try_cast((m -> 'annual_avg_temp')::VARCHAR AS DOUBLE) AS annual_avg_temp,
       try_cast((m -> 'annual_avg_precip')::VARCHAR AS DOUBLE) AS annual_avg_precip,
       try_cast((m -> 'annual_avg_humidity')::VARCHAR AS DOUBLE) AS annual_avg_humidity,
       try_cast((m -> 'annual_avg_solar_rad')::VARCHAR AS DOUBLE) AS annual_avg_solar_rad,
       try_cast((m -> 'annual_avg_wind_speed')::VARCHAR AS DOUBLE) AS annual_avg_wind_speed,
       try_cast((m -> 'projected_temp_2050')::VARCHAR AS DOUBLE) AS projected_temp_2050,
       try_cast((m -> 'projected_precip_change_2050')::VARCHAR AS DOUBLE) AS projected_precip_change_2050,
       try_cast((m -> 'sea_level_rise_2100')::VARCHAR AS DOUBLE) AS sea_level_rise_2100,
       rank() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
FROM entries LEFT JOIN accented_names ON name = plain
