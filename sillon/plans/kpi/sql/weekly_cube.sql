-- uses: scored_pairs
SELECT week_start, ['region_culture', 'region', 'culture', 'all'][grouping(region, culture) + 1] AS cube_level,
       region, culture, count(*) AS kpi_rows, count(DISTINCT parcelle_id) AS plot_count,
       count(DISTINCT parcelle_id) FILTER (priorite_intervention = 'critique') AS critical_plots,
       avg(marge_estimee_fcfa) AS mean_margin, avg(risque_global_score) AS mean_risk
FROM (SELECT *, date_trunc('week', date_obs)::DATE AS week_start FROM scored_pairs)
GROUP BY week_start, CUBE (region, culture)
