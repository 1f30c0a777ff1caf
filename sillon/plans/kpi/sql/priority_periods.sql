-- uses: scored_pairs
WITH days AS (
    SELECT parcelle_id, date_obs,
           arg_min(priorite_intervention, list_position(['critique', 'surveillance', 'stable'], priorite_intervention))
               AS priority
    FROM scored_pairs GROUP BY ALL
), marked AS (
    SELECT *, coalesce(lag(priority) OVER plot <> priority OR date_obs - lag(date_obs) OVER plot > 1, true) AS opens
    FROM days WINDOW plot AS (PARTITION BY parcelle_id ORDER BY date_obs)
), periods AS (
    SELECT parcelle_id, min(date_obs) AS start_date, max(date_obs) AS end_date, priority AS priorite_intervention,
           count(*)::INTEGER AS day_count
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY parcelle_id ORDER BY date_obs) AS period FROM marked)
    GROUP BY parcelle_id, period, priority
)
SELECT *, lag(priorite_intervention) OVER (PARTITION BY parcelle_id ORDER BY start_date) AS previous_priority,
       start_date = max(start_date) OVER (PARTITION BY parcelle_id) AS is_latest
FROM periods
