-- The ten newest distinct readings of each region.
SELECT lower(region) AS region_key,
       row_number() OVER (PARTITION BY lower(region) ORDER BY event_ts, sequence_no)::INTEGER AS reading_no,
       sequence_no, event_ts, * EXCLUDE (sequence_no, event_ts, anomaly_types)
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM sensor_readings WHERE region IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY lower(region) ORDER BY event_ts DESC, sequence_no DESC) <= 10
)
