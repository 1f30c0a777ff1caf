-- The pairs formed by the mid-season load and by the load that starts from its mark.
-- uses: scored_pairs
WITH first_load AS (
    SELECT *, 1 AS load_no, TIMESTAMPTZ '2025-08-15 02:00:00+00' AS created_at,
           count(*) OVER (PARTITION BY date_obs, region, culture, parcelle_id) = 1 AS is_unique
    FROM scored_pairs WHERE is_early
)
SELECT * FROM first_load
UNION ALL
SELECT *, 2, TIMESTAMPTZ '2025-08-30 02:00:00+00',
       count(*) OVER (PARTITION BY date_obs, region, culture, parcelle_id) = 1
FROM scored_pairs
WHERE coalesce(date_obs > (SELECT max(date_obs) FROM first_load WHERE is_unique), true)
