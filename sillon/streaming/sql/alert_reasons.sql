-- uses: judged_messages
SELECT replace(topic, 'raw', 'anomalies') AS alert_topic, topic AS source_topic, reason, place::INTEGER AS reason_no,
       if(json_type(doc, 'region') = 'VARCHAR', doc ->> 'region', NULL) AS region,
       if(json_type(doc, 'parcelle_id') = 'VARCHAR', doc ->> 'parcelle_id', NULL) AS parcelle_id,
       if(json_type(doc, 'event_id') = 'VARCHAR', doc ->> 'event_id', NULL) AS event_id,
       if(json_type(doc, 'timestamp') = 'VARCHAR', doc ->> 'timestamp', NULL) AS event_time,
       if(json_type(doc, 'sequence') LIKE '%INT', try_cast(doc ->> 'sequence' AS BIGINT), NULL) AS sequence_no
FROM judged_messages, unnest(string_split(reasons, ',')) WITH ORDINALITY AS r(reason, place)
WHERE file_name IS NULL AND reasons <> ''
