-- uses: crop_facts
SELECT region, culture, count(*) AS observations, avg(rendement_kg_ha) AS mean_yield,
       regr_intercept(rendement_kg_ha, annee - 2003) AS fitted_2003,
       regr_intercept(rendement_kg_ha, annee - 2013) AS forecast_2013
FROM crop_facts WHERE region IS NOT NULL AND rendement_kg_ha > 0
GROUP BY region, culture HAVING count(DISTINCT annee) >= 5
