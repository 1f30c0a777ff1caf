-- Each plot's latest event.
SELECT parcelle_id, event_id, event_ts, region, culture, stade_croissance, presence_maladie,
       max(event_ts) FILTER (irrigation_active) OVER (PARTITION BY parcelle_id) AS last_irrigated_at,
       max(event_ts) FILTER (presence_maladie) OVER (PARTITION BY parcelle_id) AS last_sick_at
FROM field_events WHERE parcelle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcelle_id ORDER BY event_ts DESC, event_id DESC) = 1
