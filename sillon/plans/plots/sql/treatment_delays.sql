-- uses: plot_events
SELECT r.event_id, r.parcelle_id, r.type_maladie, r.event_ts AS reported_at, min(t.event_ts) AS treated_at,
       min(epoch_us(t.event_ts) - epoch_us(r.event_ts)) // 1000000 AS delay_seconds
FROM plot_events r
LEFT JOIN (SELECT * FROM plot_events WHERE intervention_humaine IN ('traitement_fongicide', 'traitement_biologique')) t
  ON t.parcelle_id = r.parcelle_id AND t.event_ts >= r.event_ts
WHERE r.presence_maladie GROUP BY ALL
