-- What three successive loads see and do. The third finds no new key.
-- uses: pairs_of_two_loads
WITH runs(run_no, run_ts) AS (
    VALUES (1, TIMESTAMPTZ '2025-08-15 02:00:00+00'), (2, TIMESTAMPTZ '2025-08-30 02:00:00+00'),
           (3, TIMESTAMPTZ '2025-08-30 02:05:00+00')
), states AS (
    SELECT run_no, run_ts, max(date_obs) FILTER (load_no < run_no) AS mark,
           count(load_no) FILTER (load_no < run_no) AS rows_before, count(load_no) AS rows_after,
           count(load_no) FILTER ((load_no = 1) = (run_no = 1)) AS loaded_today
    FROM runs LEFT JOIN (SELECT * FROM pairs_of_two_loads WHERE is_unique) ON load_no <= run_no
    GROUP BY ALL
), profiled AS (
    SELECT run_ts, coalesce(mark::VARCHAR, 'NULL') AS watermark,
           (SELECT count(*) FROM daily_farm_performance
            WHERE (run_no > 1 OR created_at <= run_ts) AND coalesce(date_obs > mark, true)) AS farm_candidates,
           (SELECT count(*) FROM daily_market_prices
            WHERE (run_no > 1 OR created_at <= run_ts) AND coalesce(date_prix > mark, true)) AS market_candidates,
           rows_before, rows_after, loaded_today
    FROM states
)
SELECT *, if(least(farm_candidates, market_candidates) > 0 AND rows_after = rows_before, 'warning', 'ok') AS status
FROM profiled
