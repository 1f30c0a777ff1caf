-- uses: log_lines
SELECT file_name, read_mode, line_no, event_id, line_text
FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS line_count FROM log_lines),
     (VALUES ('head'), ('tail')) AS modes(read_mode)
WHERE accepted AND if(read_mode = 'head', line_no <= 50, line_no > line_count - 50)
