-- uses: crop_facts
SELECT *, montant_total_fcfa / nullif(nb_beneficiaires, 0) AS fcfa_per_beneficiary,
       production_tonnes / nullif(montant_total_fcfa / 1000000, 0) AS tonnes_per_million_fcfa
FROM (
    SELECT region_id, annee, nom_region,
           sum(montant_total_fcfa)::BIGINT AS montant_total_fcfa, sum(nb_beneficiaires)::BIGINT AS nb_beneficiaires
    FROM subventions_agricoles JOIN regions ON regions.id = region_id WHERE annee IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT region AS nom_region, annee, sum(production_tonnes) AS production_tonnes FROM crop_facts GROUP BY ALL
) USING (nom_region, annee)
