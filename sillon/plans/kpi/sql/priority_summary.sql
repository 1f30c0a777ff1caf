-- Means come from integer sums, in thousandths, so that a tie is rounded exactly.
-- uses: scored_pairs
WITH exact AS (
    SELECT date_obs, region, culture, priorite_intervention,
           ((revenu_estime_fcfa + revenu_potentiel_fcfa - cout_journalier_fcfa - cout_transport_fcfa) * 1000)::BIGINT
               AS margin,
           (risque_maladie_score * 400 + stress_hydrique_score * 300 + indice_volatilite_prix * 300)::BIGINT AS risk
    FROM scored_pairs
)
SELECT date_obs, region, culture, priorite_intervention, count(*) AS nb_parcelles,
       sign(sum(margin)) * ((abs(sum(margin)) + 5 * count(margin)) // (10 * count(margin))) / 100
           AS marge_moyenne_fcfa,
       sign(sum(risk)) * ((abs(sum(risk)) + 5 * count(risk)) // (10 * count(risk))) / 100 AS risque_moyen,
       row_number() OVER (ORDER BY date_obs DESC, region, culture, priorite_intervention) AS line_no
FROM exact GROUP BY date_obs, region, culture, priorite_intervention
