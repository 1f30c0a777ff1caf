-- uses: usable_readings
SELECT event_id, parcelle_id, e.region, e.event_ts, count(*) AS dry_readings, max(r.event_ts) AS last_dry_at
FROM (SELECT DISTINCT * FROM field_events) e
JOIN usable_readings r
  ON r.region_key = lower(e.region) AND epoch_us(e.event_ts) - epoch_us(r.event_ts) BETWEEN 0 AND 86400000000
WHERE stade_croissance IN ('semis', 'croissance') AND irrigation_active IS NOT TRUE AND humidite_sol < 20
GROUP BY ALL
