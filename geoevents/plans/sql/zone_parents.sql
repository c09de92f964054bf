-- uses: validate_zones, ring_measures, edge_bands
WITH zones AS (
    SELECT shape_no AS zone_id, sum(m2) AS area_m2,
           if(area_m2 > 0, sum(m2 * x) / area_m2, NULL) AS lon,
           if(area_m2 > 0, sum(m2 * y) / area_m2, NULL) AS lat
    FROM ring_measures
    WHERE layer = 'zones' AND shape_no IN (SELECT zone_id FROM validate_zones WHERE status = 'ok')
    GROUP BY shape_no
), odd_rings AS (
    SELECT zone_id, shape_no, code, polygon_no, ring_no
    FROM zones
    JOIN edge_bands ON band = floor(lat * 2000)::BIGINT AND layer = 'current'
    WHERE (y1 > lat) != (y2 > lat) AND lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), winners AS (
    SELECT DISTINCT ON (zone_id) zone_id, code
    FROM odd_rings
    GROUP BY zone_id, shape_no, code, polygon_no
    HAVING max(ring_no) = 1
    ORDER BY shape_no
)
SELECT zone_id, area_m2, lon AS centroid_lon, lat AS centroid_lat, code AS borough_code
FROM zones
LEFT JOIN winners USING (zone_id)
