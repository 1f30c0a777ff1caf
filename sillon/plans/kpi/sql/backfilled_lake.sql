-- uses: scored_pairs
SELECT date_obs, region, culture, parcelle_id, marge_estimee_fcfa, risque_global_score, priorite_intervention,
       if(date_obs > DATE '2025-08-07', TIMESTAMPTZ '2025-08-30 02:00:00+00', TIMESTAMPTZ '2025-08-15 02:00:00+00')
           AS created_at
FROM scored_pairs WHERE is_early OR date_obs > DATE '2025-08-07'
