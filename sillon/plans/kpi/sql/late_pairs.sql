-- uses: scored_pairs
WITH judged AS (
    SELECT *, timezone('UTC', date_obs + INTERVAL 26 HOURS) AS deadline,
           coalesce(farm_created_at > deadline, false) AS farm_late, market_created_at > deadline AS price_late
    FROM scored_pairs
)
SELECT date_obs, region, count(*) AS pairs, count(*) FILTER (farm_late) AS late_farm_pairs,
       count(*) FILTER (price_late AND NOT farm_late) AS late_price_pairs,
       count(*) FILTER (price_late OR farm_late) / count(*) AS missed_share,
       max(greatest(farm_created_at, market_created_at)) AS last_arrival
FROM judged GROUP BY date_obs, region
