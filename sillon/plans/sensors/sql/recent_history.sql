-- The ten newest distinct readings.
SELECT row_number() OVER (ORDER BY event_ts, sequence_no)::INTEGER AS reading_no,
       row_number() OVER (ORDER BY event_ts DESC, sequence_no DESC) = 1 AS is_latest,
       sequence_no, event_ts, * EXCLUDE (sequence_no, event_ts, anomaly_types)
FROM (SELECT DISTINCT * FROM sensor_readings ORDER BY event_ts DESC, sequence_no DESC LIMIT 10)
