-- The audit rows of the last nightly run, less their wording.
-- uses: nightly_check_counts
SELECT '20250830T013000Z' AS run_id, check_name, severity, if(failed_rows = 0, 'PASS', 'FAIL') AS status, failed_rows
FROM nightly_check_counts
