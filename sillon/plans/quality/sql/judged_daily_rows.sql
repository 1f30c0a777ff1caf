-- Every farm and market row with the error and warning checks that it offends.
SELECT 'daily_farm_performance' AS source_table, id, date_obs AS data_date, region,
       concat_ws(',',
           if(parcelle_id || region || culture || date_obs IS NULL, 'farm_null_critical_fields', NULL),
           if(count(*) OVER (PARTITION BY parcelle_id, date_obs) > 1, 'farm_duplicate_business_key', NULL),
           if(least(surface_ha, rendement_estime_kg_ha, production_estimee_tonnes, biomasse_estimee,
                    besoin_eau_estime_mm, cout_journalier_fcfa, revenu_estime_fcfa) < 0, 'farm_negative_values', NULL)
       ) AS errors,
       if(least(stress_hydrique_score, risque_maladie_score, fertilite_sol_score, score_sante_culture) < 0
          OR greatest(stress_hydrique_score, risque_maladie_score) > 5
          OR greatest(fertilite_sol_score, score_sante_culture) > 10, 'farm_scores_out_of_range', '') AS warnings,
       id = min(id) OVER (PARTITION BY parcelle_id, date_obs) AS is_first_of_key
FROM daily_farm_performance
UNION ALL
SELECT 'daily_market_prices', id, date_prix, region,
       concat_ws(',',
           if(region || culture || date_prix IS NULL, 'market_null_critical_fields', NULL),
           if(count(*) OVER (PARTITION BY region, culture, date_prix) > 1, 'market_duplicate_business_key', NULL),
           if(least(prix_kg_fcfa, prix_tonne_fcfa, demande_locale, offre_disponible_tonnes, cout_transport_fcfa,
                    revenu_potentiel_fcfa) < 0, 'market_negative_values', NULL)
       ),
       concat_ws(',',
           if(least(indice_penurie, indice_volatilite_prix) < 0 OR greatest(indice_penurie, indice_volatilite_prix) > 5,
              'market_indices_out_of_range', NULL),
           if(abs(prix_tonne_fcfa - 1000 * prix_kg_fcfa) > 5000, 'price_kg_tonne_inconsistency', NULL)
       ),
       id = min(id) OVER (PARTITION BY region, culture, date_prix)
FROM daily_market_prices
