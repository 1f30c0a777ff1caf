-- Walk each plot's disease alerts in order, carrying the one last notified.
WITH RECURSIVE alerts AS (
    SELECT event_id, parcelle_id, event_ts,
           row_number() OVER (PARTITION BY parcelle_id ORDER BY event_ts, event_id) AS n
    FROM (SELECT DISTINCT * FROM field_events)
    WHERE parcelle_id IS NOT NULL AND presence_maladie
      AND (niveau_infestation = 'fort' OR coalesce(intervention_humaine, '') IN ('', 'aucune'))
), walk AS (
    SELECT * FROM alerts WHERE n = 1
    UNION ALL
    SELECT if(epoch_us(a.event_ts) - epoch_us(w.event_ts) >= 86400000000, a.event_id, w.event_id), a.parcelle_id,
           if(epoch_us(a.event_ts) - epoch_us(w.event_ts) >= 86400000000, a.event_ts, w.event_ts), a.n
    FROM walk w JOIN alerts a ON a.parcelle_id = w.parcelle_id AND a.n = w.n + 1
)
SELECT event_id, parcelle_id, event_ts, count(*) - 1 AS held_back FROM walk GROUP BY ALL
