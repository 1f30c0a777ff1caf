-- uses: accented_names, climate_history, scored_pairs, usable_readings
WITH figures AS (
    SELECT region,
           (1000 - annual_avg_precip) * 0.3 + annual_avg_temp * 2 + abs(projected_precip_change_2050) * 5 AS risk
    FROM climate_history WHERE is_current
    UNION ALL BY NAME SELECT region, if(priorite_intervention = 'critique', 1, 0) AS critical FROM scored_pairs
    UNION ALL BY NAME
    SELECT region, if(temperature_air > 38 OR humidite_sol < 20, 1, 0) AS stressed FROM usable_readings
    UNION ALL BY NAME SELECT region, if(presence_maladie, 1, 0) AS sick FROM (SELECT DISTINCT * FROM field_events)
)
SELECT id AS region_id, nom_region, avg(risk) AS climate_risk_index, avg(critical) AS critical_share,
       avg(stressed) AS hot_or_dry_share, avg(sick) AS sick_share
FROM regions
LEFT JOIN (figures LEFT JOIN accented_names ON region = plain) ON nom_region = coalesce(accented, region)
GROUP BY id, nom_region
