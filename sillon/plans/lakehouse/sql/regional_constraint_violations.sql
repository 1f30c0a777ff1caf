-- Violations of the keys, links and year ranges of the three regional tables.
WITH yearly AS (
    SELECT 'infrastructures' AS table_name, id, region_id, annee FROM infrastructures
    UNION ALL SELECT 'subventions_agricoles', id, region_id, annee FROM subventions_agricoles
), unique_values AS (
    SELECT table_name, 'id' AS label, id::VARCHAR AS value FROM yearly
    UNION ALL SELECT 'regions', 'id', id::VARCHAR FROM regions
    UNION ALL SELECT 'regions', 'name', nom_region FROM regions
    UNION ALL SELECT 'regions', 'code', code_region FROM regions
), counts AS (
    SELECT table_name, 'null_' || label AS check_name, count(*) - count(value) AS violations
    FROM unique_values GROUP BY ALL
    UNION ALL
    SELECT table_name, 'duplicate_' || label, count(*) FILTER (n > 1)
    FROM (SELECT *, count(*) AS n FROM unique_values GROUP BY ALL) GROUP BY ALL
    UNION ALL
    SELECT table_name, 'unknown_region', count(region_id) FILTER (region_id NOT IN (SELECT id FROM regions))
    FROM yearly GROUP BY table_name
    UNION ALL
    SELECT table_name, 'year_out_of_range', count(*) FILTER (annee < 2003 OR annee > 2012)
    FROM yearly GROUP BY table_name
    UNION ALL
    SELECT table_name, 'duplicate_region_year', count(*) FILTER (n > 1)
    FROM (SELECT table_name, count(*) AS n FROM yearly GROUP BY table_name, region_id, annee) GROUP BY table_name
)
SELECT * FROM counts
JOIN (SELECT table_name, count(*) AS total_rows FROM unique_values WHERE label = 'id' GROUP BY ALL) USING (table_name)
