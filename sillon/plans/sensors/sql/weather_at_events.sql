-- uses: usable_readings
SELECT event_id, parcelle_id, e.region, e.event_ts, r.event_ts AS reading_ts,
       sequence_no, temperature_air, humidite_sol, pluviometrie
FROM field_events e
LEFT JOIN usable_readings r
  ON r.region_key = lower(e.region) AND epoch_us(e.event_ts) - epoch_us(r.event_ts) BETWEEN 0 AND 21600000000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY r.event_ts DESC, sequence_no DESC) = 1
