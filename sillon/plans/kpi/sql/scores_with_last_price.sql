-- uses: scored_quotes
SELECT f.id AS farm_id, f.parcelle_id, f.date_obs, market_id, (f.date_obs - date_prix)::INTEGER AS price_age_days,
       marge_estimee_fcfa, risque_global_score, priorite_intervention
FROM daily_farm_performance f LEFT JOIN scored_quotes q ON q.farm_id = f.id
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY date_prix DESC, market_id DESC) = 1
