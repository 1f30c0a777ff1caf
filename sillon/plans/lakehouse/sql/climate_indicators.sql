-- uses: enriched_crop_facts, climate_history
SELECT s.region, culture, annee, infra_id, subvention_id, rendement_kg_ha, production_tonnes, nb_forages,
       valeur_subvention_par_beneficiaire, production_par_habitant_rural,
       annual_avg_temp, annual_avg_precip, projected_precip_change_2050,
       (1000 - annual_avg_precip) * 0.3 + annual_avg_temp * 2 + abs(projected_precip_change_2050) * 5
           AS climate_risk_index,
       rendement_kg_ha / nullif(annual_avg_temp / 25, 0) AS climate_adjusted_yield,
       production_par_habitant_rural / nullif(annual_avg_precip, 0) * 100 AS economic_vulnerability_score
FROM enriched_crop_facts s LEFT JOIN climate_history c ON c.region = s.region AND c.is_current
