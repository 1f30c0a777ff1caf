-- uses: crop_facts
SELECT f.*, r.id AS region_id, r.* EXCLUDE (id),
       i.id AS infra_id, i.* EXCLUDE (id, region_id, annee),
       s.id AS subvention_id, s.* EXCLUDE (id, region_id, annee),
       montant_total_fcfa / nullif(nb_beneficiaires, 0) AS valeur_subvention_par_beneficiaire,
       production_tonnes / nullif(population_rurale, 0) AS production_par_habitant_rural
FROM crop_facts f
LEFT JOIN regions r ON r.nom_region = f.region
LEFT JOIN infrastructures i ON i.region_id = r.id AND i.annee = f.annee
LEFT JOIN subventions_agricoles s ON s.region_id = r.id AND s.annee = f.annee
