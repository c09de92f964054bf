-- uses: shapes, enriched_events
SELECT code AS area_id, first(name ORDER BY shape_no) AS name,
       first(parent ORDER BY shape_no) AS parent, first(source ORDER BY shape_no) AS source,
       count(*) AS features, sum(len(polygons))::BIGINT AS polygons,
       (SELECT count(*) FROM enriched_events WHERE borough_code = code AND is_crime = 1) AS crimes,
       (SELECT count(*) FROM enriched_events WHERE borough_code = code AND is_crime = 0) AS accidents
FROM shapes
WHERE layer = 'current' AND code IS NOT NULL
GROUP BY code
