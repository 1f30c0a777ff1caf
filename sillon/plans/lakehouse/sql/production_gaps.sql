-- uses: crop_facts
SELECT *, superficie_ha * rendement_kg_ha / 1000 AS production_calculee,
       abs(production_tonnes - production_calculee) AS ecart
FROM crop_facts
