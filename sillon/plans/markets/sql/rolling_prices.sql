-- uses: valid_quotes
SELECT q.region, q.culture, q.date_prix, q.prix_kg_fcfa, count(*)::INTEGER AS days_quoted,
       avg(w.prix_kg_fcfa) AS mean_7d, stddev_samp(w.prix_kg_fcfa) AS stddev_7d,
       count(*) > 3 AND q.prix_kg_fcfa * (count(*) - 1) > 1.25 * (sum(w.prix_kg_fcfa) - q.prix_kg_fcfa) AS is_spike
FROM valid_quotes q
JOIN valid_quotes w ON w.region = q.region AND w.culture = q.culture AND q.date_prix - w.date_prix BETWEEN 0 AND 6
GROUP BY q.region, q.culture, q.date_prix, q.prix_kg_fcfa
