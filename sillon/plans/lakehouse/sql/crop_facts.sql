-- One fact per data line of a complete CSV sheet and year.
-- uses: repaired_names
WITH sheets AS (
    SELECT file_name, string_split(file_text, chr(10)) AS texts FROM crop_files WHERE file_name LIKE '%.csv'
), lines AS (
    SELECT file_name, line_no, string_split(rtrim(line, chr(13)), ';') AS cells
    FROM (SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM sheets)
    WHERE trim(line, ' ' || chr(13)) <> ''
), headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(cells, line_no) AS names FROM lines GROUP BY file_name
), complete AS (
    SELECT * FROM headers
    WHERE len(list_distinct(
        [name FOR name IN names IF regexp_full_match(name, 'region|(superf_ha|rdt_kg_ha|prod_tonn)_20(0[3-9]|1[0-2])')]
    )) = 31
), texts AS (
    SELECT nullif(cells[list_position(names, 'region')], '') AS written_region,
           split_part(file_name, '-', 1) AS culture,
           annee::INTEGER AS annee,
           cells[list_position(names, 'superf_ha_' || annee)] AS area,
           cells[list_position(names, 'rdt_kg_ha_' || annee)] AS yield,
           cells[list_position(names, 'prod_tonn_' || annee)] AS production
    FROM lines JOIN complete USING (file_name), range(2003, 2013) AS years(annee)
    WHERE line_no > header_no
)
SELECT coalesce(repaired, written_region) AS region, culture, annee,
       try_cast(area AS DOUBLE) AS superficie_ha,
       try_cast(yield AS DOUBLE) AS rendement_kg_ha,
       try_cast(production AS DOUBLE) AS production_tonnes
FROM texts LEFT JOIN repaired_names ON written_region = garbled
