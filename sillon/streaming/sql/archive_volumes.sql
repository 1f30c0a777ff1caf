-- uses: archived_records
SELECT topic, timezone('UTC', record_ts)::DATE AS record_date, count(*) AS record_count,
       count(DISTINCT partition_id) AS partition_count, sum(strlen(payload))::BIGINT AS payload_bytes,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM archived_records GROUP BY ALL
