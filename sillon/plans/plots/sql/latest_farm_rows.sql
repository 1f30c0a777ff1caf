-- The latest entry of each plot and day.
SELECT * FROM daily_farm_performance QUALIFY id = max(id) OVER (PARTITION BY parcelle_id, date_obs)
