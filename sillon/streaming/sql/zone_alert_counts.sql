-- uses: judged_messages, accented_names
SELECT zone_agro_ecologique, timezone('UTC', record_ts)::DATE AS alert_date, reason,
       count(*) AS alerts, max(record_ts) AS last_record_ts
FROM (
    SELECT record_ts, doc ->> 'region' AS region, unnest(string_split(reasons, ',')) AS reason
    FROM judged_messages WHERE topic = 'sensor.raw' AND reasons <> ''
)
LEFT JOIN accented_names ON region = plain
LEFT JOIN regions ON nom_region = coalesce(accented, region)
GROUP BY ALL
