-- uses: crop_facts
WITH totals AS (
    SELECT region, culture, annee, sum(production_tonnes) AS production_tonnes
    FROM crop_facts WHERE region IS NOT NULL GROUP BY ALL
)
SELECT t.*, p.production_tonnes AS previous_tonnes,
       t.production_tonnes / nullif(p.production_tonnes, 0) AS growth_factor,
       t.production_tonnes / nullif(sum(t.production_tonnes) OVER (PARTITION BY t.culture, t.annee), 0) AS crop_share
FROM totals t LEFT JOIN totals p ON p.region = t.region AND p.culture = t.culture AND p.annee = t.annee - 1
