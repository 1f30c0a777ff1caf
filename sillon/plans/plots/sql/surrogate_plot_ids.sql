-- Every farm row with its place in one global order.
SELECT id, row_number() OVER (ORDER BY region, culture, date_obs, id) AS row_no,
       'PARC-' || (1000 + row_no) AS new_parcelle_id
FROM daily_farm_performance
