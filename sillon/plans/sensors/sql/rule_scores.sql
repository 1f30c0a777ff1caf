-- uses: judged_messages
WITH outcomes AS (
    SELECT rule_name, if(rule_name = 'any', reasons <> '', contains(reasons, rule_name)) AS fires,
           (doc ->> 'is_anomaly') = 'true' AS faulty
    FROM judged_messages, unnest([
        'temperature_air_gt_38', 'humidite_sol_lt_20', 'indice_stress_hydrique_gt_1_8', 'ph_sol_out_of_range', 'any'
    ]) AS rules(rule_name)
    WHERE topic = 'sensor.raw' AND accepted AND json_type(doc, 'is_anomaly') = 'BOOLEAN'
)
SELECT rule_name,
       count(*) FILTER (fires AND faulty) AS true_positives, count(*) FILTER (fires AND NOT faulty) AS false_positives,
       count(*) FILTER (NOT fires AND faulty) AS false_negatives,
       count(*) FILTER (NOT fires AND NOT faulty) AS true_negatives,
       avg(faulty::INTEGER) FILTER (fires) AS rule_precision, avg(fires::INTEGER) FILTER (faulty) AS rule_recall
FROM outcomes GROUP BY rule_name
