-- The ten nightly checks in order, with their failures. The two key checks count keys, not rows.
-- uses: judged_daily_rows, unpriced_rows
WITH checks(check_no, check_name, severity) AS (
    VALUES (1, 'farm_null_critical_fields', 'error'), (2, 'market_null_critical_fields', 'error'),
           (3, 'farm_duplicate_business_key', 'error'), (4, 'market_duplicate_business_key', 'error'),
           (5, 'farm_negative_values', 'error'), (6, 'market_negative_values', 'error'),
           (7, 'farm_scores_out_of_range', 'warning'), (8, 'market_indices_out_of_range', 'warning'),
           (9, 'price_kg_tonne_inconsistency', 'warning'), (10, 'farm_market_join_coverage_yesterday', 'warning')
), failures AS (
    SELECT failed FROM judged_daily_rows, unnest(string_split(errors || ',' || warnings, ',')) AS names(failed)
    WHERE is_first_of_key OR failed NOT LIKE '%duplicate%'
    UNION ALL SELECT 'farm_market_join_coverage_yesterday' FROM unpriced_rows WHERE is_yesterday
)
SELECT check_no, check_name, severity, count(failed) AS failed_rows
FROM checks LEFT JOIN failures ON failed = check_name GROUP BY ALL
