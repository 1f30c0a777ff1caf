-- Every plot passes its id along the links to all greater ones that it can reach.
-- uses: plot_events
WITH RECURSIVE reports AS (
    SELECT * FROM plot_events WHERE presence_maladie AND region || culture || type_maladie IS NOT NULL
), links AS (
    SELECT DISTINCT a.parcelle_id, b.parcelle_id AS neighbour
    FROM reports a JOIN reports b USING (region, culture, type_maladie)
    WHERE abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 86400000000
), reach AS (
    SELECT DISTINCT parcelle_id, parcelle_id AS origin FROM reports
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (parcelle_id) WHERE origin < neighbour
)
SELECT parcelle_id, outbreak_id, count(*) OVER (PARTITION BY outbreak_id) AS outbreak_plots,
       min(min(event_ts)) OVER (PARTITION BY outbreak_id) AS outbreak_start, count(*) AS report_count
FROM reports JOIN (SELECT parcelle_id, min(origin) AS outbreak_id FROM reach GROUP BY ALL) USING (parcelle_id)
GROUP BY parcelle_id, outbreak_id
