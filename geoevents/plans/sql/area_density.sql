-- uses: score_areas, ring_measures
WITH yearly AS (
    SELECT area_id, period[:4] AS year, sum(crimes)::BIGINT AS crimes,
           sum(accidents)::BIGINT AS accidents,
           (SELECT coalesce(sum(m2), 0) / 1e6 FROM ring_measures
            WHERE layer = 'current' AND code = area_id) AS area_km2
    FROM score_areas
    GROUP BY area_id, year
)
SELECT *, if(area_km2 > 0, crimes / area_km2, NULL) AS crimes_per_km2,
       if(area_km2 > 0, accidents / area_km2, NULL) AS accidents_per_km2
FROM yearly
