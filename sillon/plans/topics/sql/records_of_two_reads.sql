-- Every record with the read that delivers it: the first, if it or a later one of its partition came in time.
-- uses: parsed_records
SELECT topic, partition_id, record_offset,
       if(min(record_ts) OVER (PARTITION BY topic, partition_id ORDER BY record_offset DESC)
          < TIMESTAMPTZ '2025-08-23 00:00:00+00', 1, 2) AS read_no,
       record_ts, payload, doc IS NOT NULL AS decoded
FROM parsed_records
