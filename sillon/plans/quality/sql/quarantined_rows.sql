-- uses: judged_daily_rows
SELECT source_table, id, concat_ws(',', nullif(errors, ''), nullif(warnings, '')) AS failed_checks,
       if(errors <> '', 'error', 'warning') AS severity
FROM judged_daily_rows WHERE errors || warnings <> ''
