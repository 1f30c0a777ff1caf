-- The stripped, non-blank lines of the field logs, and whether each is one JSON object.
WITH files AS (
    SELECT file_name, string_split(regexp_replace(file_text, '^\x{FEFF}', ''),
                                   if(contains(file_text, chr(10)), chr(10), '\n')) AS texts
    FROM field_log_files
), lines AS (
    SELECT file_name, place, trim(line, ' ' || chr(9) || chr(13)) AS line_text, try_cast(line_text AS JSON) AS doc
    FROM (SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS place FROM files)
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY place) AS line_no, line_text,
       coalesce(json_type(doc) = 'OBJECT', false) AS accepted,
       if(json_type(doc, 'event_id') = 'VARCHAR', doc ->> 'event_id', NULL) AS event_id
FROM lines WHERE line_text <> ''
