-- uses: parsed_records
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY partition_id, record_offset)::INTEGER AS replay_no,
       partition_id, record_offset, record_ts, payload, doc IS NOT NULL AS decoded
FROM parsed_records QUALIFY replay_no <= 100
