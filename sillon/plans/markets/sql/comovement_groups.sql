-- uses: valid_quotes
WITH RECURSIVE links AS (
    SELECT culture, a.region, b.region AS neighbour
    FROM valid_quotes a JOIN valid_quotes b USING (culture, date_prix) WHERE a.region <> b.region
    GROUP BY ALL
    HAVING count(*) >= 20 AND isfinite(corr(a.prix_kg_fcfa, b.prix_kg_fcfa))
       AND corr(a.prix_kg_fcfa, b.prix_kg_fcfa) >= 0.7
), reach AS (
    SELECT DISTINCT culture, region, region AS reached FROM valid_quotes
    UNION
    SELECT r.culture, r.region, neighbour FROM reach r JOIN links l ON l.culture = r.culture AND l.region = reached
)
SELECT culture, region, min(reached) AS group_region, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.culture = r.culture AND l.region = r.region) AS direct_links
FROM reach r GROUP BY culture, region
