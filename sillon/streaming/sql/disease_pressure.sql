-- Each event counts in the four windows that started within the 24 hours before it.
SELECT lower(region) AS region_key, to_timestamp((epoch_us(event_ts) // 21600000000 - back) * 21600) AS window_start,
       count(*) AS event_count, count(*) FILTER (presence_maladie) AS sick_events,
       count(*) FILTER (presence_maladie AND niveau_infestation = 'fort') AS severe_events,
       count(*) FILTER (presence_maladie) / count(*) AS sick_share
FROM (SELECT DISTINCT * FROM field_events WHERE region IS NOT NULL), range(4) AS steps(back)
GROUP BY ALL
