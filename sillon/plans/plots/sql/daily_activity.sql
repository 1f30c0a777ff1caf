-- uses: latest_farm_rows, plot_events
SELECT parcelle_id, date_obs AS activity_date,
       CASE WHEN id IS NULL THEN 'field' WHEN count(event_id) = 0 THEN 'farm' ELSE 'both' END AS found_in,
       besoin_eau_estime_mm, risque_maladie_score,
       count(event_id) AS event_count, count(*) FILTER (presence_maladie) AS sick_events,
       sum(if(isfinite(dose_irrigation_mm), dose_irrigation_mm, 0)) AS irrigation_mm,
       sum(if(isfinite(engrais_applique_kg), engrais_applique_kg, 0)) AS fertiliser_kg
FROM latest_farm_rows FULL JOIN plot_events USING (parcelle_id, date_obs)
GROUP BY parcelle_id, date_obs, id, besoin_eau_estime_mm, risque_maladie_score
