-- uses: parsed_records
SELECT prefix, topic, partition_id, record_offset, record_ts, payload
FROM parsed_records
JOIN (
    VALUES ('sensor.raw', 'topics'), ('sensor.anomalies', 'anomalies'),
           ('field.raw', 'field/raw'), ('field.anomalies', 'field/anomalies')
) AS shelves(topic, prefix) USING (topic)
WHERE doc IS NOT NULL
