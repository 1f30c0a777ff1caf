-- uses: nightly_check_counts, judged_daily_rows
WITH kept AS (
    SELECT * FROM judged_daily_rows WHERE errors = ''
), farm AS (
    SELECT * FROM daily_farm_performance WHERE id IN (SELECT id FROM kept WHERE source_table LIKE '%farm%')
), market AS (
    SELECT region, culture, date_prix AS date_obs, id IN (SELECT id FROM kept WHERE source_table LIKE '%market%') AS ok
    FROM daily_market_prices
), raw AS (
    SELECT coalesce(string_agg(check_name || '=' || failed_rows, ', ' ORDER BY check_no)
                    FILTER (severity = 'error'), '')
               AS failed_errors,
           count(*) FILTER (severity = 'warning')::INTEGER AS failed_warnings
    FROM nightly_check_counts WHERE failed_rows > 0
), warnings_left AS (
    SELECT unnest(string_split(warnings, ',')) FROM kept WHERE warnings <> ''
    UNION
    SELECT 'coverage' FROM farm ANTI JOIN (FROM market WHERE ok) USING (region, culture, date_obs)
    WHERE date_obs = DATE '2025-08-29'
)
SELECT 'raw' AS attempt, failed_errors = '' AS gate_passed, failed_errors, failed_warnings,
       if(failed_errors = '',
          (SELECT count(*) FROM daily_farm_performance JOIN market USING (region, culture, date_obs)), 0)
           AS rows_loaded
FROM raw
UNION ALL
SELECT 'cleaned', true, '', (SELECT count(*) FROM warnings_left)::INTEGER,
       (SELECT count(*) FROM farm JOIN market USING (region, culture, date_obs) WHERE ok)
