-- Sensor alerts, less their detection time.
-- uses: judged_messages
SELECT partition_id, record_offset, topic AS source_topic, reasons, payload
FROM judged_messages WHERE topic = 'sensor.raw' AND reasons <> ''
