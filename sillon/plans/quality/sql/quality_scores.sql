-- uses: judged_daily_rows
SELECT source_table, data_date, region, count(*) AS total_rows, count(*) FILTER (errors <> '') AS error_rows,
       count(*) FILTER (errors = '' AND warnings <> '') AS warning_rows,
       count(*) FILTER (errors || warnings = '') / count(*) AS quality_score
FROM judged_daily_rows GROUP BY ALL
