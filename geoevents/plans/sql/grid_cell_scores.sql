-- uses: curated_events
WITH cells AS (
    SELECT bin_id, period, sum(is_crime)::BIGINT AS crimes, sum(is_accident)::BIGINT AS accidents,
           count(*) AS risk, max(count(*)) OVER (PARTITION BY period) AS peak
    FROM curated_events
    GROUP BY bin_id, period
)
SELECT bin_id, period, crimes, accidents, 100 * (peak - risk) / peak AS safety_score,
       CASE WHEN 3 * risk <= peak THEN 'green' WHEN 3 * risk <= 2 * peak THEN 'yellow' ELSE 'red' END
           AS color,
       (rank() OVER (PARTITION BY period ORDER BY risk) - 1) / count(*) OVER (PARTITION BY period)
           AS safer_share
FROM cells
