-- Figures on the 10,000 newest distinct readings.
SELECT count(*) AS total_generated_in_buffer, count(*) FILTER (is_anomaly) AS anomaly_count_in_buffer,
       coalesce(arg_max(sequence_no, (event_ts, sequence_no)), 0) AS latest_sequence
FROM (SELECT DISTINCT * FROM sensor_readings ORDER BY event_ts DESC, sequence_no DESC LIMIT 10000)
