-- uses: valid_quotes
SELECT culture, date_prix, count(*) AS region_count, min(prix_kg_fcfa) AS min_price, max(prix_kg_fcfa) AS max_price,
       first(region ORDER BY prix_kg_fcfa, region) AS cheapest_region,
       first(region ORDER BY prix_kg_fcfa DESC, region) AS dearest_region,
       median(prix_kg_fcfa::DOUBLE) AS median_price,
       sum(offre_disponible_tonnes)::DECIMAL(20, 2) AS total_supply, sum(demande_locale)::DECIMAL(20, 2) AS total_demand
FROM valid_quotes GROUP BY culture, date_prix
