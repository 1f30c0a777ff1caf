-- uses: crop_facts
SELECT r.id AS region_id, y.annee::INTEGER AS annee, nom_region,
       (SELECT count(*) FROM infrastructures WHERE region_id = r.id AND annee = y.annee) AS infrastructure_rows,
       (SELECT count(*) FROM subventions_agricoles WHERE region_id = r.id AND annee = y.annee) AS subsidy_rows,
       (SELECT count(DISTINCT culture) FROM crop_facts
        WHERE region = nom_region AND annee = y.annee AND production_tonnes IS NOT NULL) AS crops_reported
FROM regions r, range(2003, 2013) AS y(annee)
