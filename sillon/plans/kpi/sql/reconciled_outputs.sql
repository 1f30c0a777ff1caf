-- uses: pairs_of_two_loads
SELECT date_obs, count(*) AS lake_rows, count(*) FILTER (is_unique) AS table_rows,
       count(*) FILTER (NOT is_unique) AS set_aside_rows, count(*) AS summarized_rows
FROM (SELECT * FROM pairs_of_two_loads QUALIFY load_no = max(load_no) OVER (PARTITION BY date_obs))
GROUP BY date_obs
