-- uses: latest_farm_rows, plot_events
WITH RECURSIVE days AS (
    SELECT parcelle_id, date_obs AS balance_date, greatest(besoin_eau_estime_mm, 0)::DECIMAL(18, 2) AS need_mm,
           sum(if(isfinite(dose_irrigation_mm) AND dose_irrigation_mm > 0,
                  round(least(dose_irrigation_mm, 1e16)::VARCHAR::DECIMAL(38, 20), 2), 0)) AS irrigation_mm,
           row_number() OVER (PARTITION BY parcelle_id ORDER BY date_obs) AS n
    FROM latest_farm_rows FULL JOIN plot_events USING (parcelle_id, date_obs)
    WHERE date_obs BETWEEN (SELECT timezone('UTC', min(event_ts))::DATE FROM field_events)
                       AND (SELECT timezone('UTC', max(event_ts))::DATE FROM field_events)
    GROUP BY parcelle_id, date_obs, besoin_eau_estime_mm
), walk AS (
    SELECT *, greatest(need_mm - irrigation_mm, 0)::DECIMAL(18, 2) AS deficit_mm FROM days WHERE n = 1
    UNION ALL
    SELECT d.*, greatest(deficit_mm + d.need_mm - d.irrigation_mm, 0)
    FROM walk w JOIN days d ON d.parcelle_id = w.parcelle_id AND d.n = w.n + 1
)
SELECT * EXCLUDE (n) REPLACE (try_cast(irrigation_mm AS DECIMAL(18, 2)) AS irrigation_mm) FROM walk
