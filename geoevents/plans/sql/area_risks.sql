-- uses: enriched_events, area_ids
-- Scores in three variants: as they are, with severity weights, and before the newest snapshots.
WITH weighted AS (
    SELECT 'plain' AS variant, 1 AS weight, * FROM enriched_events
    UNION ALL
    SELECT 'severity', CASE if(is_accident = 1, lower(trim(kind, ' ')), NULL)
                       WHEN 'fatal' THEN 10 WHEN 'grave' THEN 5 ELSE 1 END, *
    FROM enriched_events
    UNION ALL
    SELECT 'old', 1, * FROM enriched_events
    WHERE arrival < if(is_crime = 1, (SELECT max(snapshot_date) FROM raw_crime),
                                     (SELECT max(snapshot_date) FROM raw_accidents))
), totals AS (
    SELECT variant, area_id, period, coalesce(sum(is_crime), 0)::BIGINT AS crimes,
           coalesce(sum(is_accident), 0)::BIGINT AS accidents, coalesce(sum(weight), 0)::BIGINT AS risk
    FROM (FROM area_ids, (SELECT DISTINCT variant, period FROM weighted))
    LEFT JOIN (SELECT *, borough_code AS area_id FROM weighted) USING (variant, area_id, period)
    GROUP BY ALL
)
SELECT *, max(risk) OVER (PARTITION BY variant, period) AS peak,
       if(peak = 0, 100, 100 * (peak - risk) / peak) AS safety_score,
       CASE WHEN 3 * risk <= peak THEN 'green' WHEN 3 * risk <= 2 * peak THEN 'yellow' ELSE 'red' END
           AS color
FROM totals
