-- Alerts on the lines of the field logs, less their detection time.
-- uses: judged_messages
SELECT file_name, line_no, topic AS source_topic, reasons, payload
FROM judged_messages WHERE file_name IS NOT NULL AND reasons <> ''
