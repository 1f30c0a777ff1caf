-- uses: pairs_of_two_loads
SELECT date_obs, region, culture, parcelle_id,
       production_estimee_tonnes::DECIMAL(12, 2) AS production_estimee_tonnes,
       revenu_estime_fcfa::DECIMAL(14, 2) AS revenu_estime_fcfa,
       revenu_potentiel_fcfa::DECIMAL(14, 2) AS revenu_potentiel_fcfa,
       round(marge_estimee_fcfa::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(14, 2) AS marge_estimee_fcfa,
       round(risque_global_score::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(8, 2) AS risque_global_score,
       score_sante_culture::DECIMAL(8, 2) AS score_sante_culture, indice_penurie::DECIMAL(8, 2) AS indice_penurie,
       priorite_intervention, created_at
FROM pairs_of_two_loads WHERE is_unique
