-- uses: climate_indicators
WITH points AS (
    SELECT culture, rendement_kg_ha AS y,
           unnest(['annual_avg_precip', 'annual_avg_temp', 'nb_forages', 'valeur_subvention_par_beneficiaire'])
               AS driver,
           unnest([annual_avg_precip, annual_avg_temp, nb_forages, valeur_subvention_par_beneficiaire]) AS x
    FROM climate_indicators
)
SELECT culture, driver, count(x + y) AS observations,
       if(count(x + y) >= 3 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1
          AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(x, y), NULL) AS correlation
FROM points GROUP BY culture, driver
