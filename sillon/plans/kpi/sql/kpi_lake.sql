-- uses: scored_pairs
SELECT date_obs, region, culture, parcelle_id,
       production_estimee_tonnes::DOUBLE AS production_estimee_tonnes,
       revenu_estime_fcfa::DOUBLE AS revenu_estime_fcfa, revenu_potentiel_fcfa::DOUBLE AS revenu_potentiel_fcfa,
       marge_estimee_fcfa, risque_global_score,
       score_sante_culture::DOUBLE AS score_sante_culture, indice_penurie::DOUBLE AS indice_penurie,
       priorite_intervention, TIMESTAMPTZ '2025-08-30 02:00:00+00' AS created_at
FROM scored_pairs
