-- uses: scored_pairs
WITH plots AS (
    SELECT * FROM scored_pairs WHERE priorite_intervention = 'critique'
    QUALIFY row_number() OVER (
        PARTITION BY date_obs, region, parcelle_id ORDER BY risque_global_score DESC, marge_estimee_fcfa, culture
    ) = 1
)
SELECT date_obs, region,
       row_number() OVER (
           PARTITION BY date_obs, region ORDER BY risque_global_score DESC, marge_estimee_fcfa, parcelle_id
       )::INTEGER AS visit_rank,
       parcelle_id, culture, risque_global_score, marge_estimee_fcfa,
       count(*) OVER (PARTITION BY date_obs, region) AS critical_plots
FROM plots QUALIFY visit_rank <= 10
