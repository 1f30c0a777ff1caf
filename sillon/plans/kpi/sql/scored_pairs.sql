-- Farm rows with the quotes of their own day. A pair is early if the mid-season load saw both rows.
-- uses: scored_quotes
SELECT *, coalesce(farm_created_at <= TIMESTAMPTZ '2025-08-15 02:00:00+00'
                   AND market_created_at <= TIMESTAMPTZ '2025-08-15 02:00:00+00', false) AS is_early
FROM scored_quotes WHERE date_prix = date_obs
