-- uses: latest_farm_rows
SELECT *, count(*) OVER (PARTITION BY region, culture) AS peer_count,
       rank() OVER (PARTITION BY region, culture ORDER BY net_fcfa DESC) AS peer_rank
FROM (
    SELECT parcelle_id, region, culture, count(*) AS day_count, min(date_obs) AS first_day, max(date_obs) AS last_day,
           sum(cout_journalier_fcfa)::DECIMAL(22, 2) AS total_cost,
           sum(revenu_estime_fcfa)::DECIMAL(22, 2) AS total_revenue,
           sum(revenu_estime_fcfa - cout_journalier_fcfa)::DECIMAL(22, 2) AS net_fcfa
    FROM latest_farm_rows WHERE cout_journalier_fcfa >= 0 AND revenu_estime_fcfa >= 0 GROUP BY ALL
)
