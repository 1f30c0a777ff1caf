-- The example checks on readings and field events.
WITH counts(check_name, severity, failed_rows) AS (
    SELECT 'sensor_null_region', 'error', count(*) - count(region) FROM sensor_readings
    UNION ALL
    SELECT 'sensor_duplicate_key', 'error', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM sensor_readings GROUP BY sequence_no, event_ts)
    UNION ALL
    SELECT 'field_null_plot', 'error', count(*) - count(parcelle_id) FROM field_events
    UNION ALL
    SELECT 'field_duplicate_key', 'error', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM field_events GROUP BY event_id)
    UNION ALL
    SELECT 'field_dose_without_irrigation', 'warning', count(*) FROM field_events
    WHERE irrigation_active = false AND isfinite(dose_irrigation_mm) AND dose_irrigation_mm > 0
    UNION ALL
    SELECT 'field_unknown_plot', 'warning', count(parcelle_id) FROM field_events
    WHERE parcelle_id NOT IN (SELECT parcelle_id FROM daily_farm_performance)
)
SELECT check_name, severity, if(failed_rows = 0, 'PASS', 'FAIL') AS status, failed_rows FROM counts
