-- uses: parsed_records
WITH timed AS (
    SELECT *, if(regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'),
                 epoch_us(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ)), NULL) AS event_us,
           epoch_us(record_ts) - event_us AS delay
    FROM parsed_records
), ranked AS (
    SELECT *, max(event_us) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS newest_us,
           count(delay) OVER (PARTITION BY topic, partition_id ORDER BY delay) AS not_above,
           count(delay) OVER (PARTITION BY topic, partition_id) AS total
    FROM timed
)
SELECT topic, partition_id, count(*) AS record_count, count(delay) AS timed_records,
       count(*) FILTER (newest_us - event_us > 600000000) AS late_records,
       min(delay) FILTER (100 * not_above >= 50 * total) AS median_delay_us,
       min(delay) FILTER (100 * not_above >= 99 * total) AS p99_delay_us,
       max(delay) AS max_delay_us
FROM ranked GROUP BY topic, partition_id
