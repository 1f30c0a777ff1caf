-- uses: scored_pairs
WITH farm_ids AS (
    SELECT max(id) AS latest, max(id) FILTER (created_at <= TIMESTAMPTZ '2025-08-15 02:00:00+00') AS early
    FROM daily_farm_performance GROUP BY parcelle_id, date_obs
), market_ids AS (
    SELECT max(id) AS latest, max(id) FILTER (created_at <= TIMESTAMPTZ '2025-08-15 02:00:00+00') AS early
    FROM daily_market_prices GROUP BY region, culture, date_prix
), stored AS (
    SELECT * FROM scored_pairs
    WHERE farm_id IN (SELECT early FROM farm_ids) AND market_id IN (SELECT early FROM market_ids)
), fresh AS (
    SELECT date_obs, region, culture, parcelle_id, farm_id, market_id,
           marge_estimee_fcfa, risque_global_score, priorite_intervention
    FROM scored_pairs
    WHERE farm_id IN (SELECT latest FROM farm_ids) AND market_id IN (SELECT latest FROM market_ids)
)
SELECT fresh.*,
       CASE WHEN stored.farm_id IS NULL THEN 'inserted'
            WHEN stored.farm_id = fresh.farm_id AND stored.market_id = fresh.market_id THEN 'kept'
            ELSE 'updated'
       END AS merge_action
FROM fresh LEFT JOIN stored USING (date_obs, region, culture, parcelle_id)
