-- uses: parsed_records
SELECT topic, entry.key AS member_name,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string'
            ELSE lower(entry.type)
       END AS json_type,
       count(*) AS record_count, count(*) / any_value(records) AS record_share,
       min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS records FROM parsed_records WHERE doc IS NOT NULL),
     json_each(doc) AS entry
GROUP BY ALL
