-- uses: area_dimension, validate_zones, zone_parents, latest_scores
WITH candidates AS (
    SELECT area_id, 'borough' AS area_kind, name, parent, 1 AS priority, 0 AS zone_id FROM area_dimension
    UNION ALL
    SELECT zone_code, 'zone', zone_name, borough_code, 2, zone_id
    FROM validate_zones LEFT JOIN zone_parents USING (zone_id) WHERE usable AND zone_code IS NOT NULL
    UNION ALL
    SELECT DISTINCT area_id, 'no_boundary', NULL, NULL, 3, 0 FROM stored_scores
), spans AS (
    SELECT area_id, min(period) AS first_period, count(DISTINCT period) AS periods FROM stored_scores GROUP BY ALL
)
SELECT area_id, area_kind, name, parent, period, safety_score, color, crimes, accidents, first_period,
       coalesce(periods, 0) AS stored_periods
FROM (SELECT DISTINCT ON (area_id) * FROM candidates ORDER BY priority, zone_id)
LEFT JOIN latest_scores USING (area_id)
LEFT JOIN spans USING (area_id)
