-- uses: parsed_records
SELECT event_id, partition_id, record_offset, record_ts, payload, count(*) OVER (PARTITION BY event_id) AS copies
FROM (SELECT *, doc ->> 'event_id' AS event_id FROM parsed_records)
WHERE topic = 'field.raw' AND json_type(doc, 'event_id') = 'VARCHAR' AND event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, partition_id, record_offset) = 1
