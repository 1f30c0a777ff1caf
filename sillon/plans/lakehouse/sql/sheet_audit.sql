-- Per file, its fate and what its data lines lose.
-- uses: repaired_names
WITH required AS (
    SELECT ['region'] || flatten([['superf_ha_' || y, 'rdt_kg_ha_' || y, 'prod_tonn_' || y] FOR y IN range(2003, 2013)])
        AS wanted
), sheets AS (
    SELECT file_name, wanted,
           [string_split(rtrim(l, chr(13)), ';')
            FOR l IN string_split(file_text, chr(10)) IF trim(l, ' ' || chr(13)) <> '']
               AS lines
    FROM crop_files, required
), judged AS (
    SELECT *, CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored' WHEN missing = [] THEN 'loaded' ELSE 'incomplete' END
               AS status
    FROM (SELECT *, [name FOR name IN wanted IF list_position(lines[1], name) IS NULL] AS missing FROM sheets)
), data_lines AS (
    SELECT file_name, [line[list_position(lines[1], name)] FOR name IN wanted] AS cells
    FROM judged, unnest(lines[2:]) AS l(line) WHERE status = 'loaded'
)
SELECT file_name, status, if(status = 'incomplete', array_to_string(missing, ','), NULL) AS missing_columns,
       count(cells) AS data_lines,
       count(cells) FILTER ((coalesce(repaired, nullif(cells[1], '')) IN (SELECT nom_region FROM regions)) IS NOT TRUE)
           AS unknown_region_lines,
       coalesce(sum(len([c FOR c IN cells[2:] IF c <> '' AND try_cast(c AS DOUBLE) IS NULL])), 0)::BIGINT
           AS unreadable_cells
FROM judged LEFT JOIN data_lines USING (file_name) LEFT JOIN repaired_names ON cells[1] = garbled
GROUP BY ALL
