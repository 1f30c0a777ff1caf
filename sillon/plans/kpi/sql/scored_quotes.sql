-- Each farm row scored against every quote of its market from the same day or the seven before.
SELECT f.id AS farm_id, m.id AS market_id, f.created_at AS farm_created_at, m.created_at AS market_created_at,
       f.* EXCLUDE (id, created_at), m.* EXCLUDE (id, created_at, region, culture),
       revenu_estime_fcfa::DOUBLE + revenu_potentiel_fcfa::DOUBLE
           - cout_journalier_fcfa::DOUBLE - cout_transport_fcfa::DOUBLE AS marge_estimee_fcfa,
       risque_maladie_score::DOUBLE * 0.4::DOUBLE + stress_hydrique_score::DOUBLE * 0.3::DOUBLE
           + indice_volatilite_prix::DOUBLE * 0.3::DOUBLE AS risque_global_score,
       CASE WHEN risque_global_score >= 3.5::DOUBLE OR marge_estimee_fcfa < 0 THEN 'critique'
            WHEN risque_global_score >= 2.3::DOUBLE THEN 'surveillance'
            ELSE 'stable'
       END AS priorite_intervention
FROM daily_farm_performance f
JOIN daily_market_prices m ON m.region = f.region AND m.culture = f.culture AND date_obs - date_prix BETWEEN 0 AND 7
