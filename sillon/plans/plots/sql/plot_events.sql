-- Each field event that names a plot, once, with its day.
SELECT DISTINCT *, timezone('UTC', event_ts)::DATE AS date_obs FROM field_events WHERE parcelle_id IS NOT NULL
