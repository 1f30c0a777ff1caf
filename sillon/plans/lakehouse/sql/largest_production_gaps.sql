-- uses: production_gaps
SELECT row_number() OVER (
           ORDER BY ecart DESC NULLS LAST, region, culture, annee, superficie_ha, rendement_kg_ha, production_tonnes
       )::INTEGER AS gap_rank, *
FROM production_gaps
QUALIFY gap_rank <= 5
