-- uses: crop_facts
SELECT region, annee, row_number() OVER (PARTITION BY region, annee ORDER BY total DESC, culture)::INTEGER AS crop_rank,
       culture, total AS production_tonnes
FROM (SELECT region, annee, culture, round(sum(production_tonnes), 3) AS total FROM crop_facts GROUP BY ALL)
WHERE region IS NOT NULL AND total IS NOT NULL
QUALIFY crop_rank <= 3
