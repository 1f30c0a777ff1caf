-- uses: climate_indicators
SELECT region, avg(production_tonnes) AS avg_production, avg(climate_risk_index) AS avg_climate_risk,
       avg(valeur_subvention_par_beneficiaire) AS avg_subvention_efficiency
FROM climate_indicators GROUP BY region
