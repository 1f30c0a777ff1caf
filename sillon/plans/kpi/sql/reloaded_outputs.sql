-- All outputs after a mid-season load and a reload of the days after its mark, per line of the reports.
-- uses: scored_pairs
WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY date_obs, region, culture, parcelle_id) = 1 AS is_unique,
           if(date_obs > DATE '2025-08-07', TIMESTAMPTZ '2025-08-30 02:00:00+00', TIMESTAMPTZ '2025-08-15 02:00:00+00')
               AS run_ts,
           ((revenu_estime_fcfa + revenu_potentiel_fcfa - cout_journalier_fcfa - cout_transport_fcfa) * 1000)::BIGINT
               AS margin,
           (risque_maladie_score * 400 + stress_hydrique_score * 300 + indice_volatilite_prix * 300)::BIGINT AS risk
    FROM scored_pairs WHERE is_early OR date_obs > DATE '2025-08-07'
)
SELECT date_obs, region, culture, priorite_intervention, count(*) AS lake_rows,
       count(*) FILTER (is_unique) AS table_rows, count(*) FILTER (NOT is_unique) AS set_aside_rows,
       (sum(round(marge_estimee_fcfa::VARCHAR::DECIMAL(38, 20), 2)) FILTER (is_unique))::DECIMAL(24, 2)
           AS table_margin_fcfa,
       max(run_ts) FILTER (is_unique) AS table_created_at, count(*) AS nb_parcelles,
       sign(sum(margin)) * ((abs(sum(margin)) + 5 * count(margin)) // (10 * count(margin))) / 100
           AS marge_moyenne_fcfa,
       sign(sum(risk)) * ((abs(sum(risk)) + 5 * count(risk)) // (10 * count(risk))) / 100 AS risque_moyen,
       max(run_ts) AS summary_run_ts
FROM stored GROUP BY date_obs, region, culture, priorite_intervention
