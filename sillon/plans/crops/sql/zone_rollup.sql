-- uses: crop_facts
SELECT CASE grouping(annee, zone_agro_ecologique, region)
           WHEN 0 THEN 'region' WHEN 1 THEN 'zone' WHEN 3 THEN 'year' ELSE 'total'
       END AS rollup_level,
       annee, zone_agro_ecologique, region, count(*) AS fact_count,
       sum(f.superficie_ha) AS superficie_ha, sum(f.production_tonnes) AS production_tonnes,
       sum(f.superficie_ha * f.rendement_kg_ha) FILTER (f.superficie_ha > 0)
           / sum(f.superficie_ha) FILTER (f.superficie_ha > 0 AND f.rendement_kg_ha IS NOT NULL) AS rendement_kg_ha
FROM crop_facts f LEFT JOIN regions ON nom_region = region
GROUP BY ROLLUP (annee, zone_agro_ecologique, region)
