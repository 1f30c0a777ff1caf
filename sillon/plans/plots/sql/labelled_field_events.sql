-- Every stored field event with the labels of the rules that it breaks.
SELECT event_id, event_ts, parcelle_id,
       concat_ws(',',
           if(presence_maladie AND niveau_infestation = 'fort', 'maladie_forte', NULL),
           if(presence_maladie AND coalesce(intervention_humaine, '') = '', 'maladie_sans_intervention', NULL),
           if(presence_maladie AND intervention_humaine = 'aucune', 'maladie_non_traitee', NULL),
           if(isfinite(dose_irrigation_mm) AND dose_irrigation_mm > 25, 'sur_irrigation', NULL),
           if(isfinite(engrais_applique_kg) AND engrais_applique_kg > 22, 'sur_dose_engrais', NULL),
           if(stade_croissance IN ('semis', 'croissance') AND NOT coalesce(irrigation_active, false),
              'stress_hydrique_potentiel', NULL)) AS reasons
FROM field_events
