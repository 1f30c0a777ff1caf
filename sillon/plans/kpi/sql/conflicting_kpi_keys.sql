-- uses: scored_pairs
SELECT date_obs, region, culture, parcelle_id, count(*) AS batch_rows, bool_or(is_early) AS in_target
FROM scored_pairs WHERE date_obs > DATE '2025-08-12'
GROUP BY ALL HAVING batch_rows > 1 OR in_target
